-- needs: all_sides
SELECT utag, count(*) AS sides, sum(win)::BIGINT AS win, count(DISTINCT opponent) AS opponents,
       count(DISTINCT deck_id) AS decks, first(deck_id ORDER BY deck_sides DESC, deck_id) AS main_deck,
       min(ts) AS first_ts, max(ts) AS last_ts,
       last(trophies::BIGINT ORDER BY ts, rec_id, side) - first(trophies ORDER BY ts, rec_id, side) AS trophy_change
FROM (SELECT *, count(deck_id) OVER (PARTITION BY utag, deck_id) AS deck_sides FROM all_sides)
GROUP BY utag

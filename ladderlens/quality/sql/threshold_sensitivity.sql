-- needs: all_sides
WITH grid AS (
    SELECT max_gap::DOUBLE AS max_gap, min_league
    FROM (VALUES (0.25), (0.5), (0.75), (1.5)) gaps(max_gap), (VALUES (0), (6), (8)) leagues(min_league)
), decks AS (
    SELECT max_gap, min_league, deck_id, count(*) AS count, sum(win)::BIGINT AS win,
           count(*) >= 80 AND count(DISTINCT utag) >= 10 AS is_supported
    FROM grid JOIN all_sides ON complete AND active AND gap <= max_gap AND lower_league >= min_league
    GROUP BY ALL
)
SELECT max_gap, min_league, coalesce(sum(count) // 2, 0)::BIGINT AS battles, count(deck_id) AS decks,
       count(*) FILTER (is_supported) AS supported,
       unnest(first({best_deck: deck_id, best_count: count, best_win: win}
                    ORDER BY win / count DESC, count DESC, deck_id) FILTER (is_supported))
FROM grid LEFT JOIN decks USING (max_gap, min_league)
GROUP BY max_gap, min_league

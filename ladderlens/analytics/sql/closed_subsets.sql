-- A set is closed if its own codes are the only ones that all of its decks hold.
-- needs: held_sets
WITH supported AS (
    SELECT k, id, count(*) AS count, sum(win)::BIGINT AS win, count(DISTINCT deck_id) AS decks
    FROM held_sets
    GROUP BY ALL
    HAVING count(*) >= 80 AND count(DISTINCT utag) >= 10
), companions AS (
    SELECT id, code, count(*) AS decks
    FROM (SELECT DISTINCT id, deck_id, held FROM held_sets JOIN supported USING (id)), unnest(held) codes(code)
    GROUP BY ALL
)
SELECT k, id, count, win, decks FROM supported JOIN companions USING (id, decks) GROUP BY ALL HAVING count(*) = k

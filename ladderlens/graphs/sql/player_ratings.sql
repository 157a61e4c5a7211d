-- needs: all_sides
WITH RECURSIVE games AS MATERIALIZED (
    SELECT utag, opponent, win > 0 AS won FROM all_sides WHERE utag <> opponent
), updates(step, utag, rating) AS (
    SELECT DISTINCT 0, utag, 1::DOUBLE FROM games
    UNION ALL
    SELECT own.step + 1, own.utag,
           (count(*) FILTER (won) + 1) / (2 / (own.rating + 1) + sum(1 / (own.rating + other.rating)))
    FROM updates own JOIN games USING (utag) JOIN updates other ON other.utag = games.opponent
    WHERE own.step < 20
    GROUP BY own.step, own.utag, own.rating
)
SELECT utag, count(*) AS games, count(*) FILTER (won) AS wins, rating
FROM games JOIN updates USING (utag)
WHERE step = 20
GROUP BY ALL

-- After 150 steps the walk is within 0.85 ^ 150, about 3e-11, of its limit.
-- needs: eligible_sides
WITH RECURSIVE links AS MATERIALIZED (
    SELECT opposing_deck_id AS loser, deck_id AS winner, count(*) AS weight
    FROM eligible_sides
    WHERE win > 0 AND deck_id <> opposing_deck_id
    GROUP BY ALL
), decks AS MATERIALIZED (
    SELECT deck_id, count(*) FILTER (win > 0) AS wins, count(*) FILTER (win <= 0) AS losses, count(*) OVER () AS n
    FROM eligible_sides
    WHERE deck_id <> opposing_deck_id
    GROUP BY deck_id
), walk(step, deck_id, wins, losses, n, score) AS (
    SELECT 0, *, 1 / n FROM decks
    UNION ALL
    SELECT step + 1, deck_id, wins, losses, n,
           0.85::DOUBLE * coalesce(inflow, 0) + sum(score * if(losses = 0, 1, 0.15::DOUBLE)) OVER () / n
    FROM walk
    LEFT JOIN (
        SELECT winner, sum(score * weight / losses) AS inflow FROM walk JOIN links ON loser = deck_id GROUP BY winner
    ) ON winner = deck_id
    WHERE step < 150
)
SELECT deck_id, wins, losses, score FROM walk WHERE step = 150

-- Totals per deck, and its place in leaderboard order.
-- needs: eligible_sides
SELECT *, count >= 80 AND players >= 10 AS supported,
       row_number() OVER (ORDER BY win / count DESC, count DESC, deck_id) AS place
FROM (
    SELECT deck_id, held, count(*) AS count, sum(win)::BIGINT AS win, count(*) FILTER (win > 0) AS won,
           count(DISTINCT utag) AS players
    FROM eligible_sides
    GROUP BY ALL
)

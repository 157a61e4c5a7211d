-- needs: all_sides
SELECT period, ctag, (rank() OVER (PARTITION BY period ORDER BY sum(score) DESC))::INT AS rank,
       sum(score)::BIGINT AS score, count(*) AS sides, sum(win)::BIGINT AS win, count(DISTINCT utag) AS players,
       first(utag ORDER BY points DESC, utag) AS top_player
FROM (
    SELECT *, warclan.period AS period, sum(score) OVER (PARTITION BY warclan.period, ctag, utag) AS points
    FROM all_sides
    WHERE warclan.period IS NOT NULL AND ctag <> '' AND warclan.training[side + 1] IS NOT TRUE
)
GROUP BY period, ctag

-- needs: subset_appearances
WITH periods AS (
    SELECT k, id, ts >= TIMESTAMP '2024-11-18' AS later, count(*) AS count, sum(win) AS win,
           count(DISTINCT utag) AS players
    FROM subset_appearances
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY win / count DESC, count DESC, id) AS rank
    FROM periods
    WHERE NOT later AND count >= 80 AND players >= 10
    QUALIFY rank <= 100000
)
SELECT ranked.k, list_filter([10, 100, 1000, 10000, 100000], lambda bound: rank <= bound)[1] AS up_to_rank,
       count(*) AS entries, sum(ranked.count)::BIGINT AS count_before,
       sum(ranked.win) / sum(ranked.count) AS ratio_before, coalesce(sum(periods.count), 0)::BIGINT AS count_after,
       sum(periods.win) / sum(periods.count) AS ratio_after
FROM ranked LEFT JOIN periods ON periods.id = ranked.id AND periods.later
GROUP BY ALL

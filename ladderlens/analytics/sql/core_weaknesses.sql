-- needs: held_sets
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY win / count, count DESC, against))::INT AS rank, against,
       count, win, overall_ratio
FROM (
    SELECT id, against, count(*) AS count, sum(win)::BIGINT AS win
    FROM (SELECT id, win, unnest(opposing_held) AS against FROM held_sets WHERE k = 4)
    GROUP BY ALL
)
JOIN (
    SELECT id, avg(win) AS overall_ratio FROM held_sets WHERE k = 4
    GROUP BY id HAVING count(*) >= 80 AND count(DISTINCT utag) >= 10
) USING (id)
WHERE count >= 80
QUALIFY rank <= 3

-- needs: subset_appearances
SELECT grain, period_start, k,
       (row_number() OVER (PARTITION BY grain, period_start, k ORDER BY win / count DESC, count DESC, id))::INT AS rank,
       id, count, win, players
FROM (
    SELECT grain, date_trunc(grain, ts)::DATE AS period_start, k, id, count(*) AS count, sum(win)::BIGINT AS win,
           count(DISTINCT utag) AS players
    FROM subset_appearances, (VALUES ('week'), ('month')) grains(grain)
    GROUP BY ALL
)
WHERE count >= 80 AND players >= 10
QUALIFY rank <= 100

-- needs: valid_sightings
SELECT day, n AS sightings, early, late, lags[(50 * n + 99) // 100] AS p50, lags[(95 * n + 99) // 100] AS p95,
       lags[(99 * n + 99) // 100] AS p99, lags[n] AS max_lag
FROM (
    SELECT day, count(*) AS n, count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 86400) AS late,
           list(lag ORDER BY lag) AS lags
    FROM (SELECT collected_at::DATE AS day, epoch_us(collected_at) // 1000000 - second AS lag FROM valid_sightings)
    GROUP BY day
)

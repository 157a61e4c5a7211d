-- needs: monthly_loads as runs, battles_per_run
SELECT rec_id, ts, min(run) AS first_load, max(run) AS last_load, max(run) = (SELECT max(run) FROM runs) AS live
FROM battles_per_run
GROUP BY rec_id, ts

SELECT known_before::DATE AS run, known_before,
       greatest(known_before - INTERVAL 9 WEEK, TIMESTAMP '2024-09-26 09:00:00') AS cutoff
FROM generate_series(TIMESTAMP '2024-10-07', TIMESTAMP '2024-12-02', INTERVAL 1 WEEK) mondays(known_before)

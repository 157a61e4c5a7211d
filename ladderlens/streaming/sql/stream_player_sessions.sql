-- needs: timely_sightings as counted_sightings, all_sides
SELECT utag, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS sides, sum(win)::BIGINT AS win,
       max(trophies) AS peak_trophies
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY utag ORDER BY ts) AS session
    FROM (
        SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY utag ORDER BY ts) + INTERVAL 30 MINUTE, true) AS starts
        FROM all_sides
    )
)
GROUP BY utag, session

-- needs: timely_sightings as counted_sightings, eligible_sides
SELECT time_bucket(INTERVAL 6 HOUR, ts) - to_hours(6 * back) AS window_start, code, count(*) AS count,
       sum(win)::BIGINT AS win
FROM eligible_sides, unnest(held) codes(code), range(4) steps(back)
GROUP BY ALL

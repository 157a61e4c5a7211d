-- needs: valid_sightings
SELECT date, round, tag_low, tag_high, min(rec_id) AS rec_id, count(*) AS sightings,
       count(*) FILTER (utag0 <> survivor_utag0) AS mirrored,
       count(DISTINCT if(winner = 1, utag0, utag1)) > 1 AS winner_conflict
FROM (
    SELECT *, first(utag0) OVER (PARTITION BY date, round, tag_low, tag_high ORDER BY rec_id) AS survivor_utag0
    FROM valid_sightings
)
GROUP BY ALL

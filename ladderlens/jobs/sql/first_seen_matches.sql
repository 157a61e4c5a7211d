-- needs: valid_sightings
SELECT rec_id, ts, round, tag_low, tag_high, date_trunc('month', collected_at)::DATE AS first_load
FROM valid_sightings
QUALIFY row_number() OVER (PARTITION BY date, round, tag_low, tag_high ORDER BY first_load, rec_id) = 1

-- The clean battles of each row of runs(run, known_before, cutoff), from the sightings known by then.
-- needs: valid_sightings
SELECT *
FROM (
    SELECT *
    FROM runs JOIN valid_sightings ON collected_at < known_before
    QUALIFY rec_id = min(rec_id) OVER (PARTITION BY run, date, round, tag_low, tag_high)
)
WHERE ts > cutoff
QUALIFY coalesce(second - lag(second) OVER (
    PARTITION BY run, round, tag_low, tag_high, elixir_low, elixir_high ORDER BY ts, rec_id) > 10, true)

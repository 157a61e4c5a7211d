-- Recent sightings without exact copies, each with the number of its chain of near duplicates.
-- needs: counted_sightings, run_settings
SELECT *, sum(starts_chain::INT) OVER (PARTITION BY fingerprint ORDER BY ts, rec_id) AS chain
FROM (
    SELECT *, second - lag(second) OVER (PARTITION BY fingerprint ORDER BY ts, rec_id) AS gap_seconds,
           coalesce(gap_seconds > near_gap, true) AS starts_chain
    FROM (
        SELECT *, (round, tag_low, tag_high, elixir_low + 0, elixir_high + 0) AS fingerprint,
               count(*) OVER copies AS copies
        FROM counted_sightings, run_settings
        WINDOW copies AS (PARTITION BY date, round, tag_low, tag_high)
        QUALIFY rec_id = min(rec_id) OVER copies
    )
    WHERE ts > cutoff
)

-- The values whose percentiles league_quantiles estimates.
-- needs: all_sides
SELECT league, metric, list(value ORDER BY value) AS ascending
FROM (
    SELECT league, unnest(['trophies', 'strength', 'elixir']) AS metric, unnest([trophies, strength, elixir]) AS value
    FROM all_sides
)
WHERE isfinite(value)
GROUP BY league, metric

-- needs: subset_stats, run_settings
SELECT k, (row_number() OVER (PARTITION BY k ORDER BY win / count DESC, count DESC, id))::INT AS rank,
       subset_stats.* EXCLUDE (k)
FROM subset_stats, run_settings
QUALIFY rank <= top_n

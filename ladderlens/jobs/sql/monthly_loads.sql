SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(collected_at)))::DATE AS run,
       run + INTERVAL 1 MONTH AS known_before, TIMESTAMP '2024-09-30' AS cutoff
FROM battles

-- needs: min_support
SELECT k, (row_number() OVER (PARTITION BY k ORDER BY lower DESC, count DESC, id))::INT AS rank, id, count, win,
       lower, upper, (row_number() OVER (PARTITION BY k ORDER BY win / count DESC, count DESC, id))::INT AS plain_rank
FROM (
    SELECT *, 1.96::DOUBLE AS z, z * sqrt(win * (count - win) / count + z * z / 4) AS margin,
           (win + z * z / 2 - margin) / (count + z * z) AS lower, (win + z * z / 2 + margin) / (count + z * z) AS upper
    FROM min_support
    WHERE win BETWEEN 0 AND count
)
QUALIFY rank <= 1000

-- needs: min_support
WITH tested AS (
    SELECT k, id, count, win,
           CASE WHEN 2 * win <= count THEN 1 WHEN win >= count THEN pow(0.5, count)
                ELSE exp(-win * ln(2 * win / count) - (count - win) * ln(2 * (count - win) / count)) END AS p_value
    FROM min_support
), scaled AS (
    SELECT *, p_value / cume_dist() OVER (PARTITION BY k ORDER BY p_value) AS rate FROM tested
)
SELECT * EXCLUDE (rate), min(rate) OVER (PARTITION BY k ORDER BY p_value DESC) AS q_value, q_value <= 0.05 AS is_winner
FROM scaled

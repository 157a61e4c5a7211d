-- needs: held_sets, eligible_sides
SELECT k, id, count(*) AS approx_count, total_sides
FROM held_sets, (SELECT count(*) AS total_sides FROM eligible_sides)
WHERE k IN (4, 6, 7, 8)
GROUP BY ALL
HAVING 100 * count(*) >= total_sides

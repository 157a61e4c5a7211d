-- needs: subset_appearances
SELECT k, id, if(k = 8, coalesce(evo, ''), '') AS evo, if(k = 8, coalesce(tower, ''), '') AS tower, count(*) AS count
FROM subset_appearances
GROUP BY ALL

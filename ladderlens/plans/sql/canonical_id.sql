-- needs: all_sides
SELECT deck, coalesce(array_to_string(cards, ''), '') AS id, count(*) AS count
FROM all_sides
WHERE deck IS NOT NULL
GROUP BY ALL

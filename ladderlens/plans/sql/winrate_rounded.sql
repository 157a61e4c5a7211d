-- needs: eligible_sides
SELECT deck_id, part, code, count(*) AS count, count(*) FILTER (win > 0) AS won,
       floor(1000 * count(*) FILTER (win > 0) / count(*) + 0.5) / 10 AS winrate
FROM (
    SELECT deck_id, win, 'evo' AS part, unnest(evos) AS code FROM eligible_sides
    UNION ALL
    SELECT deck_id, win, 'tower', unnest(towers) FROM eligible_sides
)
GROUP BY deck_id, part, code

-- needs: eligible_sides, position_choices
SELECT deck_id, k, array_to_string(list_select(cards, slots), '') AS id, count, win
FROM (SELECT deck_id, cards, count(*) AS count, sum(win)::BIGINT AS win FROM eligible_sides GROUP BY ALL),
     position_choices
WHERE k IN (4, 6, 7, 8)

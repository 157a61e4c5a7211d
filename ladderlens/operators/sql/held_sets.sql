-- One row per eligible side and non-empty set of distinct codes that it holds.
-- needs: eligible_sides, position_choices
SELECT k, id, deck_id, held, opposing_held, utag, win
FROM eligible_sides
JOIN (
    SELECT deck_id, k, array_to_string(list_select(held, slots), '') AS id
    FROM (SELECT DISTINCT deck_id, held FROM eligible_sides), position_choices
    WHERE slots[-1] <= len(held)
) USING (deck_id)

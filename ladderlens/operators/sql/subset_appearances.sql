-- One row per eligible side and choice of deck positions.
-- needs: eligible_sides, position_choices, run_settings
SELECT k, id, deck_id, ts, utag, win, advantage, league, ctrophies, evo, tower
FROM eligible_sides
JOIN (
    SELECT deck_id, k, array_to_string(list_select(cards, slots), '') AS id
    FROM (SELECT DISTINCT deck_id, cards FROM eligible_sides), position_choices, run_settings
    WHERE list_contains(sizes, k)
) USING (deck_id)

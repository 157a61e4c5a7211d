-- needs: all_sides
SELECT rec_id, side, 'deck_length' AS problem, '' AS codes FROM all_sides WHERE deck_id IS NULL
UNION ALL
SELECT rec_id, side, problem, string_agg(DISTINCT code, '' ORDER BY code)
FROM (
    SELECT rec_id, side, 'unknown_card' AS problem, code FROM all_sides, unnest(held) codes(code)
    WHERE code NOT IN (SELECT code FROM cards WHERE kind <> 'tower')
    UNION ALL
    SELECT rec_id, side, 'repeated_card', code FROM all_sides, unnest(all_sides.cards) codes(code)
    GROUP BY rec_id, side, code HAVING count(*) > 1
    UNION ALL
    SELECT rec_id, side, 'evo_not_in_deck', code FROM all_sides, unnest(evos) codes(code)
    WHERE NOT list_contains(held, code)
    UNION ALL
    SELECT rec_id, side, 'cannot_evolve', code FROM all_sides, unnest(evos) codes(code)
    WHERE code NOT IN (SELECT code FROM cards WHERE can_evolve)
    UNION ALL
    SELECT rec_id, side, 'unknown_tower', code FROM all_sides, unnest(towers) codes(code)
    WHERE code NOT IN (SELECT code FROM cards WHERE kind = 'tower')
)
GROUP BY rec_id, side, problem

-- needs: all_sides
SELECT rec_id, side, slot::INT AS slot, substr(deck, 2 * slot + 1, 2) AS code
FROM (SELECT rec_id, side, deck, unnest(range(length(deck) // 2)) AS slot FROM all_sides)

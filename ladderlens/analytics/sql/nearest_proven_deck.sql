-- needs: played_decks
SELECT rare.deck_id, rare.count AS sides, proven.deck_id AS nearest,
       if(nearest IS NULL, NULL, len(list_intersect(rare.held, proven.held)))::INT AS shared,
       proven.win / proven.count AS nearest_ratio
FROM played_decks rare
LEFT JOIN (SELECT * FROM played_decks WHERE supported) proven ON len(list_intersect(rare.held, proven.held)) >= 4
WHERE NOT rare.supported
QUALIFY row_number() OVER (PARTITION BY rare.deck_id ORDER BY shared DESC, proven.place) = 1

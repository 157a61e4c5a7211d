-- The sides that are fair evidence, each with the opposing deck.
-- needs: all_sides
SELECT own.*, other.deck_id AS opposing_deck_id, other.held AS opposing_held
FROM all_sides own
JOIN all_sides other ON other.rec_id = own.rec_id AND other.side <> own.side
WHERE own.eligible

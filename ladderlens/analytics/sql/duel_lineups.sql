-- needs: played_decks
WITH candidates AS (
    SELECT deck_id, held, count, 1000 * win // count AS points FROM played_decks WHERE supported AND len(held) = 8
), lineups AS (
    SELECT a.deck_id AS deck_a, b.deck_id AS deck_b, c.deck_id AS deck_c,
           a.points + b.points + c.points AS points, a.count + b.count + c.count AS count
    FROM candidates a
    JOIN candidates b ON a.deck_id < b.deck_id AND NOT list_has_any(a.held, b.held)
    JOIN candidates c ON b.deck_id < c.deck_id AND NOT list_has_any(a.held || b.held, c.held)
)
SELECT (row_number() OVER (ORDER BY points DESC, count DESC, deck_a, deck_b, deck_c))::INT AS rank, *
FROM lineups
QUALIFY rank <= 1000

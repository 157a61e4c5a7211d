-- needs: picked_cards, played_decks
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS rank, deck_id,
       coalesce(array_to_string(list_filter(held, lambda code: NOT list_contains(picked, code)), ''), '') AS to_add,
       count, win
FROM picked_cards, played_decks
WHERE len(picked) BETWEEN 1 AND 7 AND supported AND list_has_all(held, picked)
QUALIFY rank <= 3

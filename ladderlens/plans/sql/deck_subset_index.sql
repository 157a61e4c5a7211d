-- needs: subset_appearances, played_decks
SELECT deck_id, k, id, (count(*) // any_value(count))::INT AS ways, count(*) AS appearances
FROM subset_appearances JOIN played_decks USING (deck_id)
GROUP BY deck_id, k, id

-- needs: played_decks, winrate_rounded
SELECT deck_id AS id,
       concat('[', string_agg(entry, ',' ORDER BY code) FILTER (part = 'evo'), ']') AS evos,
       concat('[', string_agg(entry, ',' ORDER BY code) FILTER (part = 'tower'), ']') AS towers
FROM played_decks
LEFT JOIN (SELECT deck_id, part, code, json_array(code, count, winrate)::VARCHAR AS entry FROM winrate_rounded)
    USING (deck_id)
GROUP BY deck_id

-- needs: eligible_sides, played_decks
SELECT deck_id, opposing_deck_id AS against, count(*) AS count, sum(win)::BIGINT AS win, avg(win) AS win_ratio,
       sum(advantage) AS advantage_sum
FROM eligible_sides
WHERE deck_id IN (SELECT deck_id FROM played_decks WHERE supported)
  AND opposing_deck_id IN (SELECT deck_id FROM played_decks WHERE supported)
GROUP BY ALL

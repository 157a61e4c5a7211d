-- needs: eligible_sides, played_decks
SELECT *, floor(1000 * win / count + 0.5) / 10 AS winrate, count / sum(count) OVER (PARTITION BY deck_id) AS share
FROM (
    SELECT deck_id, coalesce(array_to_string(evos, ''), '') AS evo_id,
           coalesce(array_to_string(towers, ''), '') AS tower_id, count(*) AS count, count(*) FILTER (win > 0) AS win
    FROM eligible_sides
    WHERE deck_id IN (SELECT deck_id FROM played_decks WHERE supported)
    GROUP BY ALL
)

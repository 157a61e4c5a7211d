-- needs: picked_cards, position_choices, min_support
SELECT request_id, k, count(count)::INT AS matched, coalesce(sum(count), 0)::BIGINT AS count,
       coalesce(sum(win), 0)::BIGINT AS win, sum(win) / sum(count) AS win_ratio,
       first(id ORDER BY win / count DESC, count DESC, id) FILTER (count IS NOT NULL) AS best_id
FROM (
    SELECT request_id, k, array_to_string(list_select(picked, slots), '') AS id
    FROM picked_cards, position_choices
    WHERE len(picked) <= 8 AND slots[-1] <= len(picked) AND k IN (4, 6, 7, 8)
)
LEFT JOIN min_support USING (k, id)
GROUP BY request_id, k

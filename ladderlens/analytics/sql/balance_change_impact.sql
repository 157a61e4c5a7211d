-- needs: eligible_sides
SELECT change_id, code, kind,
       count(*) FILTER (earlier AND holds) AS count_before, count(*) FILTER (NOT earlier AND holds) AS count_after,
       avg(holds::INT) FILTER (earlier) AS usage_before, avg(holds::INT) FILTER (NOT earlier) AS usage_after,
       avg(win) FILTER (earlier AND holds) AS ratio_before, avg(win) FILTER (NOT earlier AND holds) AS ratio_after
FROM (
    SELECT change_id, code, kind, win, ts < effective AS earlier, list_contains(held, code) AS holds
    FROM (SELECT *, make_timestamp(epoch_us(effective_at)) AS effective FROM balance_changes)
    LEFT JOIN eligible_sides ON ts >= effective - INTERVAL 7 DAY AND ts < effective + INTERVAL 7 DAY
)
GROUP BY ALL

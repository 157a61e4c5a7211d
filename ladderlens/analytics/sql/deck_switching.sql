-- needs: all_sides
SELECT after_win, (len(held) - len(list_intersect(held, held_before)))::INT AS cards_changed, count(*) AS transitions,
       count(DISTINCT utag) AS players, sum(win)::BIGINT AS next_wins,
       count(*) / sum(count(*)) OVER (PARTITION BY after_win) AS share
FROM (
    SELECT utag, win, held, lag(held) OVER career AS held_before, lag(win) OVER career > 0 AS after_win
    FROM all_sides
    WHERE deck_id IS NOT NULL
    WINDOW career AS (PARTITION BY utag ORDER BY ts, round, rec_id, side)
)
WHERE after_win IS NOT NULL
GROUP BY after_win, cards_changed

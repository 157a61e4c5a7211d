-- needs: report_runs as runs, battles_per_run, position_choices
WITH sides AS (
    SELECT run, players[side + 1].utag AS utag, if(side = 0, winner, 1 - winner) AS win,
           list_sort(regexp_extract_all(players[side + 1].deck, '(?s)..')) AS cards
    FROM battles_per_run, (VALUES (0), (1)) sides(side)
    WHERE complete AND gap <= 0.75 AND active AND lower_league >= 6
), supported AS (
    SELECT run, k, array_to_string(list_select(cards, slots), '') AS id, count(*) AS count, sum(win)::BIGINT AS win
    FROM sides, position_choices
    WHERE k IN (4, 6, 7, 8)
    GROUP BY ALL
    HAVING count(*) >= 80 AND count(DISTINCT utag) >= 10
), entries AS (
    SELECT *, (1000 * win // count) / 10 AS winrate,
           row_number() OVER (PARTITION BY run, k ORDER BY win / count DESC, count DESC, id)::INT AS rank
    FROM supported
    QUALIFY rank <= 100000
)
SELECT k, id,
       CASE WHEN a.rank IS NULL THEN 'entered' WHEN b.rank IS NULL THEN 'left'
            WHEN b.rank < a.rank THEN 'up' WHEN b.rank > a.rank THEN 'down' ELSE 'same' END AS change,
       a.rank AS old_rank, b.rank AS new_rank, a.count AS old_count, b.count AS new_count,
       a.win AS old_win, b.win AS new_win, a.winrate AS old_winrate, b.winrate AS new_winrate
FROM (FROM entries WHERE run = 'old') a FULL JOIN (FROM entries WHERE run = 'new') b USING (k, id)

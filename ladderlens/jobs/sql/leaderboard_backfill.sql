-- needs: weekly_runs as runs, battles_per_run
WITH sides AS (
    SELECT run, players[side + 1].utag AS utag, if(side = 0, winner, 1 - winner) AS win,
           array_to_string(list_sort(regexp_extract_all(players[side + 1].deck, '(?s)..')), '') AS deck_id
    FROM battles_per_run, (VALUES (0), (1)) sides(side)
    WHERE complete AND gap <= 0.75 AND active AND lower_league >= 6
), boards AS (
    SELECT run AS as_of,
           row_number() OVER (PARTITION BY run ORDER BY sum(win) / count(*) DESC, count(*) DESC, deck_id)::INT AS rank,
           deck_id, count(*) AS count, sum(win)::BIGINT AS win
    FROM sides
    GROUP BY run, deck_id
    HAVING count(*) >= 80 AND count(DISTINCT utag) >= 10
    QUALIFY rank <= 100
)
SELECT boards.*, earlier.rank AS previous_rank
FROM boards LEFT JOIN boards earlier ON earlier.deck_id = boards.deck_id AND earlier.as_of = boards.as_of - 7

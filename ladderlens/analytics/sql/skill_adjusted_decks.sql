-- needs: eligible_sides
SELECT deck_id, count(*) AS count, sum(win)::BIGINT AS win, count(DISTINCT utag) AS players,
       sum(expectation) AS expected_wins, sum(win) / sum(expectation) AS performance,
       max(own_sides) / count(*) AS top_player_share
FROM (
    SELECT deck_id, utag, win, count(*) OVER own AS own_sides,
           (sum(win) OVER career - sum(win) OVER own + 1) / (count(*) OVER career - own_sides + 2) AS expectation
    FROM eligible_sides
    WINDOW career AS (PARTITION BY utag), own AS (PARTITION BY utag, deck_id)
)
GROUP BY deck_id
HAVING count(*) >= 80 AND count(DISTINCT utag) >= 10

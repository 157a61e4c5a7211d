-- needs: eligible_sides
SELECT ts::DATE AS day, deck_id, count(*) AS count, sum(win)::BIGINT AS win, sum(advantage) AS advantage_sum,
       count(DISTINCT utag) AS players, max(league) AS league, max(ctrophies) AS ctrophy
FROM eligible_sides
GROUP BY ALL

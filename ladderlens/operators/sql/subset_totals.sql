-- Totals of every subset, however rare.
-- needs: subset_appearances
SELECT k, id, count(*) AS count, sum(win)::BIGINT AS win, count(DISTINCT utag) AS players,
       sum(advantage) AS advantage_sum, max(league) AS league, max(ctrophies) AS ctrophy
FROM subset_appearances
GROUP BY ALL

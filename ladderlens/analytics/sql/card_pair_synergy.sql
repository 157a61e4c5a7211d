-- needs: held_sets, eligible_sides
WITH totals AS (SELECT k, id, count(*) AS count, sum(win)::BIGINT AS win FROM held_sets WHERE k <= 2 GROUP BY ALL)
SELECT a.id AS card_a, b.id AS card_b, pair.count, pair.win,
       pair.count * (SELECT count(*) FROM eligible_sides) / (a.count * b.count) AS lift,
       pair.win / pair.count AS ratio_together,
       (a.win - pair.win) / nullif(a.count - pair.count, 0) AS ratio_a_only,
       (b.win - pair.win) / nullif(b.count - pair.count, 0) AS ratio_b_only
FROM totals pair JOIN totals a ON a.id = left(pair.id, 2) JOIN totals b ON b.id = right(pair.id, 2)
WHERE pair.k = 2 AND pair.count >= 80

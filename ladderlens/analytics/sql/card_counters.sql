-- needs: eligible_sides
SELECT card, against, count(*) AS count, sum(win)::BIGINT AS win, avg(win) AS win_ratio, sum(advantage) AS advantage_sum
FROM eligible_sides, unnest(held) own(card), unnest(opposing_held) opposing(against)
GROUP BY ALL

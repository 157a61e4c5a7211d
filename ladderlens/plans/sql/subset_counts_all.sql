-- needs: subset_totals
SELECT k, id, count, win, players, advantage_sum,
       CASE WHEN count >= 80 AND players >= 10 THEN 'ok' WHEN count >= 80 THEN 'few_players'
            WHEN players >= 10 THEN 'few_appearances' ELSE 'few_both' END AS support
FROM subset_totals

-- needs: subset_totals
SELECT k, id, count, win, least(players, 11) AS nbplayers FROM subset_totals WHERE count >= 80 AND players >= 10

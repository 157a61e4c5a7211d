-- needs: subset_totals
SELECT k, id, least(players, 11) AS nbplayers FROM subset_totals

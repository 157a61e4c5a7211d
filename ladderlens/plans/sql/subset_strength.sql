-- needs: subset_totals
SELECT k, id, advantage_sum / count AS strength FROM subset_totals

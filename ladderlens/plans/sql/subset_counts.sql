-- needs: subset_totals
SELECT k, id, count, win FROM subset_totals

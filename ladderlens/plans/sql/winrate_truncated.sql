-- needs: subset_totals
SELECT k, id, count, win, (1000 * win // count) / 10 AS winrate FROM subset_totals

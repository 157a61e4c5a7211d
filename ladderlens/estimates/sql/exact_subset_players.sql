-- What approx_subset_players estimates.
-- needs: subset_totals
SELECT k, id, count, players AS approx_players FROM subset_totals WHERE count >= 80

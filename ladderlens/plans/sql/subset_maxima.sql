-- needs: subset_totals
SELECT k, id, league, ctrophy FROM subset_totals

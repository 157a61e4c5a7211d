-- needs: best_decks
SELECT k, id, count, win, rank FROM best_decks

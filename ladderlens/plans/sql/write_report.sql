-- needs: best_decks
SELECT * FROM best_decks

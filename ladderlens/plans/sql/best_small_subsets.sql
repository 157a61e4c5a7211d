-- needs: small_subset_settings as run_settings, best_decks
SELECT * EXCLUDE (evos, towers) FROM best_decks

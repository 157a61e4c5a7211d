-- needs: early_season_settings as run_settings, best_decks
SELECT * FROM best_decks

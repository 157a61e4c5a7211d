-- The entries of the report that publish_report makes of the raw log.
-- needs: logged_battles as battles, best_decks
SELECT * FROM best_decks

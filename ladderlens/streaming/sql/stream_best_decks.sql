-- needs: timely_sightings as counted_sightings, best_decks
SELECT * EXCLUDE (evos, towers) FROM best_decks

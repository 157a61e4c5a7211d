-- needs: valid_sightings
SELECT rec_id, round, tag_low, tag_high, elixir_low, elixir_high FROM valid_sightings

-- needs: valid_sightings
SELECT rec_id, date, round, tag_low, tag_high FROM valid_sightings

-- needs: valid_sightings
SELECT rec_id, ts, round, winner, utag0, utag1 FROM valid_sightings WHERE ts > TIMESTAMP '2024-09-26 09:00:00'

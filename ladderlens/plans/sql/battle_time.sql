-- needs: valid_sightings
SELECT rec_id, date, ts, second AS epoch_second FROM valid_sightings

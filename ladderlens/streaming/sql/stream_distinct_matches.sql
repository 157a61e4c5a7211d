-- needs: timely_sightings
SELECT DISTINCT date, round, tag_low, tag_high, ts FROM timely_sightings

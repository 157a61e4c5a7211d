-- The sightings that cleaning starts from.
-- needs: valid_sightings
SELECT * FROM valid_sightings

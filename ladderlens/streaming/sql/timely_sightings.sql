-- Valid sightings that arrived within 24 hours of their battle.
-- needs: valid_sightings
SELECT * FROM valid_sightings WHERE collected_at BETWEEN ts AND ts + INTERVAL 24 HOUR

-- needs: timely_sightings as counted_sightings, sighting_chains
SELECT rec_id, ts, round, winner, utag0, utag1, sum(copies) OVER (PARTITION BY fingerprint, chain)::BIGINT AS sightings
FROM sighting_chains
QUALIFY starts_chain

-- Recent battles, each once.
-- needs: sighting_chains
SELECT * FROM sighting_chains WHERE starts_chain

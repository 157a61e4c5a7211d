-- needs: sighting_chains
SELECT rec_id, first(rec_id) OVER links AS kept_rec_id, (row_number() OVER links)::INT AS position, gap_seconds,
       second - first(second) OVER links AS offset_seconds
FROM sighting_chains
WINDOW links AS (PARTITION BY fingerprint, chain ORDER BY ts, rec_id)
QUALIFY NOT starts_chain

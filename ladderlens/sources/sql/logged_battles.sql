-- The accepted lines in the shape of the battles table.
-- needs: line_verdicts
SELECT line_id AS rec_id, NULL::TIMESTAMP AS collected_at, unnest(record) FROM line_verdicts WHERE verdict = 'accepted'

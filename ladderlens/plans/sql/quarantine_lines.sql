-- needs: line_verdicts
SELECT line_id, file_name, verdict AS reason, line FROM line_verdicts WHERE verdict NOT IN ('accepted', 'skipped')

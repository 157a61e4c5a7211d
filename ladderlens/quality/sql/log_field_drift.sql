-- needs: line_verdicts
SELECT scope, field, kind, count(DISTINCT line_id) AS lines, min(file_name) AS first_file, max(file_name) AS last_file,
       CASE scope
           WHEN 'battle' THEN field IN ('date', 'game', 'mode', 'round', 'type', 'winner', 'players', 'warclan')
           WHEN 'warclan' THEN field IN ('day', 'hour_seg', 'period', 'training')
           ELSE field IN ('utag', 'ctag', 'trophies', 'ctrophies', 'exp', 'league', 'bestleague', 'deck', 'evo',
                          'tower', 'strength', 'elixir', 'touch', 'score') END AS known
FROM (
    SELECT line_id, file_name, scope, entry.key AS field,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS kind
    FROM (
        SELECT line_id, file_name, 'battle' AS scope, document AS object FROM line_verdicts
        UNION ALL
        SELECT line_id, file_name, 'player', unnest(json_extract(document, '$.players[*]')) FROM line_verdicts
        UNION ALL
        SELECT line_id, file_name, 'warclan', json_extract(document, '$.warclan') FROM line_verdicts
    ), json_each(object) entry
    WHERE json_type(object) = 'OBJECT'
)
GROUP BY scope, field, kind

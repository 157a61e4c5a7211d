-- Every log line with its verdict, its JSON document and its typed record.
SELECT *,
       CASE WHEN regexp_full_match(record.date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
            THEN TRY_CAST(left(rtrim(record.date, 'Z'), 26) AS TIMESTAMP) END AS ts,
       CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'skipped'
            WHEN document IS NULL OR NOT fits THEN 'malformed'
            WHEN ts IS NULL THEN 'bad_date'
            WHEN coalesce(len(record.players), 0) < 2 THEN 'few_players'
            WHEN record.players[1].utag IS NULL OR record.players[2].utag IS NULL THEN 'no_tag'
            ELSE 'accepted' END AS verdict
FROM (
    SELECT *,
           json_transform(document, '{
               "date": "VARCHAR", "game": "VARCHAR", "mode": "VARCHAR", "round": "INTEGER", "type": "VARCHAR",
               "winner": "INTEGER",
               "players": [{"utag": "VARCHAR", "ctag": "VARCHAR", "trophies": "INTEGER", "ctrophies": "INTEGER",
                            "exp": "INTEGER", "league": "INTEGER", "bestleague": "INTEGER", "deck": "VARCHAR",
                            "evo": "VARCHAR", "tower": "VARCHAR", "strength": "DOUBLE", "elixir": "DOUBLE",
                            "touch": "INTEGER", "score": "INTEGER"}],
               "warclan": {"day": "INTEGER", "hour_seg": "INTEGER", "period": "VARCHAR", "training": ["BOOLEAN"]}
           }') AS record,
           NOT EXISTS (
               SELECT 1
               FROM (SELECT *, regexp_replace(fullkey, '\[\d+\]', '[]', 'g') AS field FROM json_tree(document))
               WHERE type <> 'NULL' AND CASE
                   WHEN field IN ('$.players', '$.warclan.training') THEN type <> 'ARRAY'
                   WHEN field IN ('$.players[]', '$.warclan') THEN type <> 'OBJECT'
                   WHEN field = '$.warclan.training[]' THEN type <> 'BOOLEAN'
                   WHEN field IN ('$.players[].strength', '$.players[].elixir')
                       THEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   WHEN field IN ('$.round', '$.winner', '$.warclan.day', '$.warclan.hour_seg', '$.players[].trophies',
                                  '$.players[].ctrophies', '$.players[].exp', '$.players[].league',
                                  '$.players[].bestleague', '$.players[].touch', '$.players[].score')
                       THEN type NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(value AS INTEGER) IS NULL
               END
           ) AS fits
    FROM (
        SELECT *, CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line::JSON, NULL) END AS document
        FROM battle_lines
    )
)

-- needs: all_sides
WITH RECURSIVE taken AS (
    SELECT * FROM all_sides WHERE game IS DISTINCT FROM 'practice'
), debuts AS (
    SELECT utag, deck_id, min(ts) AS first_ts FROM taken WHERE deck_id IS NOT NULL GROUP BY ALL
), defeats AS (
    SELECT own.utag, other.deck_id, own.ts, own.rec_id, own.opponent
    FROM taken own JOIN taken other ON other.rec_id = own.rec_id AND other.side <> own.side
    WHERE own.win <= 0
), sourced AS (
    SELECT debuts.*, opponent AS source
    FROM debuts LEFT JOIN defeats
      ON defeats.utag = debuts.utag AND defeats.deck_id = debuts.deck_id
     AND ts < first_ts AND ts >= first_ts - INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY debuts.utag, debuts.deck_id ORDER BY ts DESC, rec_id DESC) = 1
), traced AS (
    SELECT *, utag AS origin, 0 AS depth FROM sourced WHERE source IS NULL
    UNION ALL
    SELECT sourced.*, origin, depth + 1
    FROM sourced JOIN traced ON traced.utag = sourced.source AND traced.deck_id = sourced.deck_id
)
SELECT *, count(*) OVER (PARTITION BY deck_id, origin) AS cascade_size FROM traced

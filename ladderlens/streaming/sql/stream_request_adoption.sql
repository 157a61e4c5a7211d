-- needs: timely_sightings
WITH lookups AS (
    SELECT DISTINCT request_id, utag, make_timestamp(epoch_us(requested_at)) AS asked,
           array_to_string(list_sort(regexp_extract_all(picks, '(?s)..')), '') AS deck_id
    FROM deck_requests
    WHERE utag IS NOT NULL AND length(picks) = 16
), plays AS (
    SELECT ts, player.utag AS utag, array_to_string(list_sort(regexp_extract_all(player.deck, '(?s)..')), '') AS deck_id
    FROM (SELECT ts, unnest(players[1:2]) AS player FROM timely_sightings)
    WHERE length(player.deck) = 16
)
SELECT request_id, lookups.utag, lookups.deck_id, count(ts) > 0 AS adopted, min(ts) AS played_at
FROM lookups
LEFT JOIN plays ON plays.utag = lookups.utag AND plays.deck_id = lookups.deck_id
    AND ts > asked AND ts <= asked + INTERVAL 24 HOUR
GROUP BY ALL

-- Rows with a real instant and two tagged players, flattened, with 0 for null numbers.
SELECT *, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS second,
       least(utag0, utag1) AS tag_low, greatest(utag0, utag1) AS tag_high,
       coalesce(if(utag0 < utag1, players[1].elixir, players[2].elixir), 0) AS elixir_low,
       coalesce(if(utag0 < utag1, players[2].elixir, players[1].elixir), 0) AS elixir_high,
       coalesce(length(deck0) = 16 AND length(deck1) = 16, false) AS complete,
       abs(strength0 - strength1) AS gap,
       touch0 = 1 AND touch1 = 1 AS active,
       least(bestleague0, bestleague1) AS lower_league
FROM (
    SELECT rec_id, make_timestamp(epoch_us(collected_at)) AS collected_at, date, game, mode, players, warclan,
           coalesce(round, 0) AS round, coalesce(winner, 0) AS winner,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
                THEN TRY_CAST(left(rtrim(date, 'Z'), 26) AS TIMESTAMP) END AS ts,
           players[1].utag AS utag0, players[2].utag AS utag1,
           players[1].deck AS deck0, players[2].deck AS deck1,
           coalesce(players[1].strength, 0) AS strength0, coalesce(players[2].strength, 0) AS strength1,
           coalesce(players[1].touch, 0) AS touch0, coalesce(players[2].touch, 0) AS touch1,
           coalesce(players[1].bestleague, 0) AS bestleague0, coalesce(players[2].bestleague, 0) AS bestleague1
    FROM battles
)
WHERE ts IS NOT NULL AND utag0 IS NOT NULL AND utag1 IS NOT NULL

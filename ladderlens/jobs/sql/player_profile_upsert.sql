SELECT utag, fetch_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, name, region, ctag, trophies, bestleague,
       make_timestamp(min(epoch_us(fetches.fetched_at)) OVER (PARTITION BY utag)) AS first_fetched_at,
       max(trophies) OVER (PARTITION BY utag) AS peak_trophies
FROM player_profiles fetches
WHERE utag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY utag ORDER BY fetches.fetched_at DESC, fetch_id DESC) = 1

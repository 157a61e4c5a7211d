-- needs: eligible_sides
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, deck_id))::INT AS rank, deck_id,
       count(*) AS count, sum(win)::BIGINT AS win, count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM (
    SELECT deck_id, win, coalesce(region, 'unknown') AS region
    FROM eligible_sides sides
    LEFT JOIN player_profiles fetches ON fetches.utag = sides.utag AND epoch_us(fetched_at) <= epoch_us(ts)
    QUALIFY row_number() OVER (PARTITION BY rec_id, side ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
GROUP BY region, deck_id
QUALIFY rank <= 10

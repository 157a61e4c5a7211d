-- needs: eligible_sides
SELECT dimension, segment,
       row_number() OVER (PARTITION BY dimension, segment ORDER BY win / count DESC, count DESC, deck_id)::INT AS rank,
       deck_id, count, win, players
FROM (
    SELECT dimension, segment, deck_id, count(*) AS count, sum(win)::BIGINT AS win, count(DISTINCT utag) AS players
    FROM (
        SELECT deck_id, utag, win, unnest(['game', 'mode', 'league']) AS dimension,
               unnest([coalesce(game, 'unknown'), coalesce(mode, 'unknown'), league::VARCHAR]) AS segment
        FROM eligible_sides
    )
    GROUP BY ALL
)
WHERE count >= 80 AND players >= 10
QUALIFY rank <= 20

-- needs: all_sides
SELECT utag, spell::INT AS spell, clan AS ctag, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY utag ORDER BY spell) AS valid_to, count(*) AS sides
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY utag ORDER BY ts, rec_id, side) AS spell
    FROM (
        SELECT *, nullif(ctag, '') AS clan,
               row_number() OVER career = 1 OR clan IS DISTINCT FROM lag(clan) OVER career AS starts
        FROM all_sides
        WINDOW career AS (PARTITION BY utag ORDER BY ts, rec_id, side)
    )
)
GROUP BY utag, spell, clan

-- needs: all_sides
SELECT utag, sum(length)::BIGINT AS sides, coalesce(max(length) FILTER (won), 0) AS longest_win,
       coalesce(max(length) FILTER (NOT won), 0) AS longest_loss,
       first(start ORDER BY length DESC, place) FILTER (won) AS longest_win_start,
       last(if(won, length, -length) ORDER BY place) AS current_streak
FROM (
    SELECT utag, won, count(*) AS length, min(ts) AS start, min(place) AS place
    FROM (
        SELECT utag, ts, win > 0 AS won,
               row_number() OVER (PARTITION BY utag ORDER BY ts, round, rec_id, side) AS place,
               place - row_number() OVER (PARTITION BY utag, win > 0 ORDER BY ts, round, rec_id, side) AS streak
        FROM all_sides
    )
    GROUP BY utag, won, streak
)
GROUP BY utag

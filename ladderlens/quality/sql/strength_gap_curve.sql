-- needs: kept_battles
SELECT *, favourite_wins / battles AS win_ratio,
       sum(battles) OVER (ORDER BY gap) / sum(battles) OVER () AS covered_share
FROM (
    SELECT floor(gap * 8) / 8 AS gap, count(*) AS battles,
           sum(if(strength0 >= strength1, winner, 1 - winner))::BIGINT AS favourite_wins
    FROM kept_battles
    WHERE complete AND active AND lower_league >= 6 AND isfinite(gap)
    GROUP BY 1
)

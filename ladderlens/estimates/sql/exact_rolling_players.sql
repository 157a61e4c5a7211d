-- What rolling_card_players estimates.
-- needs: eligible_sides
WITH holdings AS (
    SELECT code, ts::DATE AS day, utag, count(*) AS sides FROM eligible_sides, unnest(held) codes(code) GROUP BY ALL
)
SELECT code, last_day AS day, (sum(sides) FILTER (day = last_day))::BIGINT AS count,
       count(DISTINCT utag) FILTER (day = last_day) AS players_1d,
       count(DISTINCT utag) FILTER (day > last_day - 7) AS players_7d,
       count(DISTINCT utag) AS players_28d
FROM (SELECT DISTINCT code, day AS last_day FROM holdings) JOIN holdings USING (code)
WHERE day BETWEEN last_day - 27 AND last_day
GROUP BY code, last_day

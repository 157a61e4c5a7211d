-- needs: eligible_sides
SELECT code, count(*) AS decks, sum(e)::BIGINT AS evolved_sides, sum(p)::BIGINT AS plain_sides,
       sum(e * p / (e + p) * evolved_mean) / sum(e * p / (e + p)) AS evolved_ratio,
       sum(e * p / (e + p) * plain_mean) / sum(e * p / (e + p)) AS plain_ratio
FROM (
    SELECT deck_id, code, count(*) FILTER (evolved) AS e, count(*) FILTER (NOT evolved) AS p,
           avg(win) FILTER (evolved) AS evolved_mean, avg(win) FILTER (NOT evolved) AS plain_mean
    FROM (SELECT deck_id, code, win, list_contains(evos, code) AS evolved FROM eligible_sides, unnest(held) codes(code))
    GROUP BY ALL
)
WHERE e > 0 AND p > 0
GROUP BY code

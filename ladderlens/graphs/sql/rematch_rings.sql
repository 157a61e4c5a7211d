-- needs: all_sides
WITH RECURSIVE links AS MATERIALIZED (
    SELECT utag, opponent, count(*) AS battles
    FROM all_sides
    WHERE utag <> opponent AND game IS DISTINCT FROM 'practice'
    GROUP BY ALL
    HAVING count(*) >= 4
), reach(utag, other) AS (
    SELECT utag, utag FROM links
    UNION
    SELECT reach.utag, opponent FROM reach JOIN links ON links.utag = other
)
SELECT utag, partners, ring_id, count(*) OVER ring AS ring_size, (sum(battles) OVER ring // 2)::BIGINT AS ring_battles
FROM (SELECT utag, count(*) AS partners, sum(battles) AS battles FROM links GROUP BY utag)
JOIN (SELECT utag, min(other) AS ring_id FROM reach GROUP BY utag) USING (utag)
WINDOW ring AS (PARTITION BY ring_id)

-- needs: all_sides
WITH records AS (
    SELECT utag, opponent, count(*) AS meetings, count(*) FILTER (win > 0) AS won
    FROM all_sides WHERE utag <> opponent GROUP BY ALL
), links AS MATERIALIZED (
    SELECT own.utag, own.opponent, own.meetings, sign(own.won - other.won) AS lead
    FROM records own JOIN records other ON other.utag = own.opponent AND other.opponent = own.utag
), corners AS (
    SELECT a.utag, count(*) AS triangles, count(*) FILTER (abs(a.lead + b.lead + c.lead) = 3) AS cycles,
           count(*) FILTER (abs(a.lead + b.lead + c.lead) = 3 AND least(a.meetings, b.meetings, c.meetings) >= 2)
               AS repeated_cycles
    FROM links a JOIN links b ON b.utag = a.opponent JOIN links c ON c.utag = b.opponent AND c.opponent = a.utag
    WHERE b.utag < b.opponent
    GROUP BY ALL
)
SELECT utag, opponents, coalesce(triangles, 0) AS triangles, coalesce(cycles, 0) AS cycles,
       coalesce(repeated_cycles, 0) AS repeated_cycles
FROM (SELECT utag, count(*) AS opponents FROM links GROUP BY ALL) LEFT JOIN corners USING (utag)

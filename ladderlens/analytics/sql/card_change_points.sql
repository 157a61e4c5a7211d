-- needs: eligible_sides
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER so_far AS place, sum(sides) OVER so_far AS played, sum(won) OVER so_far AS wins,
           sum(sides) OVER (PARTITION BY code) AS all_sides
    FROM (
        SELECT code, day, count(*) AS sides, count(*) FILTER (win > 0) AS won
        FROM (SELECT unnest(held) AS code, ts::DATE AS day, win FROM eligible_sides) GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY code ORDER BY day)
), segments AS MATERIALIZED (
    SELECT code, a.place - 1 AS start, b.place AS stop, a.day AS first_day, b.day AS last_day,
           (b.played - a.played + a.sides)::BIGINT AS count, (b.wins - a.wins + a.won)::BIGINT AS win,
           2 * ln(a.all_sides) - 2 * win * ln(greatest(win, 1) / count)
               - 2 * (count - win) * ln(greatest(count - win, 1) / count) AS cost
    FROM days a JOIN days b USING (code) WHERE a.place <= b.place
), splits(code, total, bounds) AS (
    -- The best split of each first part of a series into one segment, into two, and so on.
    SELECT DISTINCT code, 0::DOUBLE, [0::BIGINT] FROM days
    UNION ALL
    SELECT splits.code, min(total + cost), list_append(arg_min(bounds, (round(total + cost, 7), bounds)), stop)
    FROM splits JOIN segments ON segments.code = splits.code AND start = bounds[-1]
    JOIN (SELECT code, max(cost) AS unsplit FROM segments GROUP BY ALL) whole ON whole.code = splits.code
    WHERE total + cost <= unsplit + 1e-6
    GROUP BY splits.code, stop
), best AS (
    SELECT code, arg_min(bounds, (-bounds[-1], round(total, 7), len(bounds), bounds)) AS bounds FROM splits GROUP BY ALL
)
SELECT code, list_position(bounds, start) AS segment, first_day, last_day, count, win, win / count AS win_ratio
FROM best JOIN segments USING (code)
WHERE bounds[segment + 1] = stop

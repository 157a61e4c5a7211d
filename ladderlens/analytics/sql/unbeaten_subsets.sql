-- needs: min_support
WITH candidates AS (
    SELECT k, id, count, win, win / count AS win_ratio, sum(cost)::BIGINT AS cost
    FROM (SELECT *, unnest(regexp_extract_all(id, '(?s)..')) AS code FROM min_support) JOIN cards USING (code)
    GROUP BY k, id, count, win
    HAVING count(cost) = k
)
SELECT * FROM candidates own
WHERE NOT EXISTS (
    FROM candidates rival
    WHERE rival.k = own.k AND rival.win * own.count >= own.win * rival.count
      AND rival.count >= own.count AND rival.cost <= own.cost
      AND (rival.win, rival.count, rival.cost) <> (own.win, own.count, own.cost)
)

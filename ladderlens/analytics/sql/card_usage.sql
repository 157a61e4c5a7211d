-- needs: eligible_sides
WITH holdings AS (SELECT unnest(held) AS code, utag, win FROM eligible_sides)
SELECT code, name, rarity, cost, count(utag) AS count, coalesce(sum(win), 0)::BIGINT AS win,
       count(DISTINCT utag) AS players, count(utag) / (SELECT greatest(count(*), 1) FROM eligible_sides) AS usage,
       avg(win) AS win_ratio
FROM (SELECT code FROM holdings UNION SELECT code FROM cards WHERE kind <> 'tower')
LEFT JOIN cards USING (code)
LEFT JOIN holdings USING (code)
GROUP BY code, name, rarity, cost

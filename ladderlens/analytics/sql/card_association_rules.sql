-- needs: held_sets, eligible_sides
WITH totals AS (SELECT id, count(*) AS count FROM held_sets WHERE k <= 3 GROUP BY ALL),
rules AS (
    SELECT antecedent, consequent, count(*) AS count
    FROM (SELECT id AS antecedent, unnest(held) AS consequent FROM held_sets WHERE k <= 3)
    GROUP BY ALL
)
SELECT antecedent, consequent, rules.count, given.count AS antecedent_count, rules.count / given.count AS confidence,
       rules.count / given.count * (SELECT count(*) FROM eligible_sides) / implied.count AS lift
FROM rules JOIN totals given ON given.id = antecedent JOIN totals implied ON implied.id = consequent
WHERE rules.count >= 80 AND 2 * rules.count >= given.count
  AND NOT list_contains(regexp_extract_all(antecedent, '(?s)..'), consequent)

-- needs: all_sides
WITH members AS (SELECT utag, date_trunc('week', min(ts))::DATE AS cohort FROM all_sides GROUP BY utag)
SELECT cohort, ((ts::DATE - cohort) // 7)::INT AS weeks_later, count(DISTINCT utag) AS active, cohort_size,
       count(DISTINCT utag) / cohort_size AS retention
FROM all_sides JOIN (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM members) USING (utag)
GROUP BY cohort, weeks_later, cohort_size

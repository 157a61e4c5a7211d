-- needs: kept_battles
WITH paused AS (
    SELECT *,
           coalesce(second - lag(second) OVER (PARTITION BY tag_low, tag_high ORDER BY ts, rec_id) > 60, true) AS starts
    FROM kept_battles
    WHERE round >= 1 AND utag0 <> utag1
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY tag_low, tag_high ORDER BY ts, rec_id) AS series FROM paused
), counted AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (PARTITION BY tag_low, tag_high, series, round ORDER BY ts, rec_id) = 1
)
SELECT tag_low, tag_high, min(ts) AS started_at, count(*) AS rounds,
       sum(if(utag0 = tag_low, winner, 1 - winner))::BIGINT AS wins_low,
       sum(if(utag0 = tag_high, winner, 1 - winner))::BIGINT AS wins_high,
       CASE WHEN wins_low > wins_high THEN tag_low WHEN wins_high > wins_low THEN tag_high END AS winner_tag
FROM counted
GROUP BY tag_low, tag_high, series

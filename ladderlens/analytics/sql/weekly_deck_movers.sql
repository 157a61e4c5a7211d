-- needs: eligible_sides, played_decks
WITH weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week, deck_id, count(*) AS count, sum(win)::BIGINT AS win,
           count(*) / sum(count(*)) OVER (PARTITION BY week) AS share
    FROM eligible_sides
    GROUP BY week, deck_id
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week ORDER BY count DESC, deck_id))::INT AS rank
    FROM weekly
    WHERE deck_id IN (SELECT deck_id FROM played_decks WHERE supported)
)
SELECT ranked.*, earlier.share AS previous_share, earlier.rank AS previous_rank,
       (SELECT sum(win) / sum(count) FROM weekly
        WHERE weekly.deck_id = ranked.deck_id AND weekly.week BETWEEN ranked.week - 21 AND ranked.week) AS ratio_4w
FROM ranked LEFT JOIN ranked earlier ON earlier.deck_id = ranked.deck_id AND earlier.week = ranked.week - 7

-- needs: eligible_sides
SELECT week, league, sum(count)::BIGINT AS sides, count(*) AS decks, max(count / total) AS top_share,
       exp(-sum(count / total * ln(count / total))) AS effective_decks,
       count(*) FILTER (2 * (through - count) < total) AS decks_for_half
FROM (
    SELECT *, sum(count) OVER (PARTITION BY week, league) AS total,
           sum(count) OVER (PARTITION BY week, league ORDER BY count DESC, deck_id) AS through
    FROM (
        SELECT coalesce(monday, 'all') AS week, coalesce(tier, 'all') AS league, deck_id, count(*) AS count
        FROM (
            SELECT date_trunc('week', ts)::DATE::VARCHAR AS monday, league::VARCHAR AS tier, deck_id FROM eligible_sides
        )
        GROUP BY deck_id, CUBE (monday, tier)
    )
)
GROUP BY week, league

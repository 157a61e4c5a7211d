-- needs: min_support
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT k, id, count, win, list({'deck_id': deck_id, 'sides': sides}) AS decks, sum(sides)::BIGINT AS sides,
           row_number() OVER (PARTITION BY k ORDER BY win / count DESC, count DESC, id)::INT AS plain_rank
    FROM min_support
    JOIN (SELECT DISTINCT id, deck_id FROM subset_appearances) USING (id)
    JOIN (SELECT deck_id, count(*) AS sides FROM eligible_sides GROUP BY ALL) USING (deck_id)
    GROUP BY k, id, count, win
), kept(k, rank, plain_rank, new_sides, covered) AS (
    SELECT DISTINCT k, 0, 0, 0::BIGINT, []::VARCHAR[] FROM ranked
    UNION ALL
    SELECT k, rank + 1, ranked.plain_rank,
           list_sum([deck.sides FOR deck IN decks IF NOT list_contains(covered, deck.deck_id)])::BIGINT AS fresh,
           list_distinct(covered || [deck.deck_id FOR deck IN decks])
    FROM kept JOIN ranked USING (k)
    WHERE ranked.plain_rank > kept.plain_rank AND 2 * fresh > sides
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY ranked.plain_rank) = 1
)
SELECT k, rank, id, plain_rank, count, win, sides, new_sides,
       sum(new_sides) OVER (PARTITION BY k ORDER BY rank) / (SELECT count(*) FROM eligible_sides) AS covered_share
FROM kept JOIN ranked USING (k, plain_rank)

-- needs: played_decks
WITH RECURSIVE decks AS MATERIALIZED (
    SELECT * FROM played_decks WHERE len(held) = 8
), sevens AS (
    SELECT deck_id, list_filter(held, lambda other: other <> code) AS seven FROM decks, unnest(held) codes(code)
), links AS MATERIALIZED (
    SELECT a.deck_id, b.deck_id AS neighbour FROM sevens a JOIN sevens b USING (seven) WHERE a.deck_id <> b.deck_id
), labels(deck_id, lowest) USING KEY (deck_id) AS (
    SELECT deck_id, deck_id FROM decks
    UNION ALL
    SELECT known.deck_id, min(changed.lowest)
    FROM labels changed JOIN links USING (deck_id) JOIN recurring.labels known ON known.deck_id = neighbour
    WHERE changed.lowest < known.lowest
    GROUP BY known.deck_id
)
SELECT deck_id, count, first(deck_id) OVER (PARTITION BY lowest ORDER BY count DESC, deck_id) AS family_id,
       count(*) OVER family AS family_decks, (sum(count) OVER family)::BIGINT AS family_count,
       (sum(win) OVER family)::BIGINT AS family_win
FROM decks JOIN labels USING (deck_id)
WINDOW family AS (PARTITION BY lowest)

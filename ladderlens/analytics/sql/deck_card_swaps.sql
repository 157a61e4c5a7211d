-- needs: played_decks
WITH decks AS (SELECT * FROM played_decks WHERE len(held) = 8 AND count >= 20)
SELECT a.deck_id, b.deck_id AS better_id,
       list_filter(a.held, lambda code: NOT list_contains(b.held, code))[1] AS card_out,
       list_filter(b.held, lambda code: NOT list_contains(a.held, code))[1] AS card_in,
       a.count, a.won AS win, b.count AS better_count, b.won AS better_win,
       (b.won / b.count - a.won / a.count) / sqrt((a.won + b.won) / (a.count + b.count)
           * (1 - (a.won + b.won) / (a.count + b.count)) * (1 / a.count + 1 / b.count)) AS z
FROM decks a, decks b
WHERE len(list_intersect(a.held, b.held)) = 7 AND b.won * a.count > a.won * b.count

-- needs: all_sides
WITH RECURSIVE debuts AS MATERIALIZED (
    SELECT utag, deck_id, row_number() OVER (PARTITION BY utag ORDER BY min((ts, round, rec_id, side))) AS place
    FROM all_sides WHERE deck_id IS NOT NULL AND game IS DISTINCT FROM 'practice' GROUP BY utag, deck_id
), followers(path, decks, utag, place, players, came) AS (
    SELECT deck_id, 1, utag, place, count(*) OVER (PARTITION BY deck_id), NULL::BIGINT FROM debuts
    UNION ALL
    SELECT path || '>' || deck_id, decks + 1, utag, debuts.place, count(*) OVER (PARTITION BY path, deck_id) AS n, players
    FROM followers JOIN debuts USING (utag)
    WHERE debuts.place > followers.place AND players >= 10
    QUALIFY n >= 10 AND 1000 * n >= (SELECT count(DISTINCT utag) FROM debuts)
)
SELECT DISTINCT path, decks, players, players / came AS confidence FROM followers WHERE decks > 1

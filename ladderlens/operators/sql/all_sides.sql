-- Both sides of every clean battle. cards holds the deck's sorted codes, and held the distinct ones.
-- needs: kept_battles
SELECT rec_id, side, ts, second, round, game, mode, warclan, complete, gap, active, lower_league,
       player.utag AS utag, if(side = 0, utag1, utag0) AS opponent, player.ctag AS ctag,
       player.deck AS deck, player.evo AS evo, player.tower AS tower,
       list_sort(regexp_extract_all(coalesce(player.deck, ''), '(?s)..')) AS cards,
       list_sort(list_distinct(cards)) AS held,
       list_sort(list_distinct(regexp_extract_all(coalesce(player.evo, ''), '(?s)..'))) AS evos,
       list_sort(list_distinct(regexp_extract_all(coalesce(player.tower, ''), '(?s)..'))) AS towers,
       CASE WHEN length(player.deck) = 16 THEN array_to_string(cards, '') END AS deck_id,
       if(side = credited_side, winner, 1 - winner) AS win,
       if(side = 0, strength0 - strength1, strength1 - strength0) AS advantage,
       coalesce(player.league, 0) AS league, coalesce(player.ctrophies, 0) AS ctrophies,
       coalesce(player.trophies, 0) AS trophies, coalesce(player.score, 0) AS score,
       coalesce(player.strength, 0) AS strength, coalesce(player.elixir, 0) AS elixir,
       complete AND gap <= max_gap AND active AND lower_league >= min_league AS eligible
FROM (SELECT *, players[side + 1] AS player FROM kept_battles, (VALUES (0), (1)) sides(side))

SELECT TIMESTAMP '2024-09-30' AS cutoff, 10 AS near_gap, 0.75 AS max_gap, 6 AS min_league, 0 AS credited_side,
       [1, 2, 3, 5] AS sizes, 80 AS min_count, 10 AS min_players, 11 AS player_cap, 100000 AS top_n

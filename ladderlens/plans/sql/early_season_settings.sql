SELECT TIMESTAMP '2024-09-26 09:00:00' AS cutoff, 15 AS near_gap, 1.0 AS max_gap, 5 AS min_league, 1 AS credited_side,
       [5, 8] AS sizes, 20 AS min_count, 5 AS min_players, NULL::INT AS player_cap, 500 AS top_n

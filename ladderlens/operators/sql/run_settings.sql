-- The season's settings. A definition that runs under others substitutes its own table for this one.
SELECT TIMESTAMP '2024-09-30' AS cutoff, 10 AS near_gap, 0.75 AS max_gap, 6 AS min_league, 0 AS credited_side,
       [4, 6, 7, 8] AS sizes, 80 AS min_count, 10 AS min_players, 11 AS player_cap, 100000 AS top_n

-- needs: subset_totals, breakdown_entries, run_settings
SELECT k, id, coalesce(evos, '[]') AS evos, coalesce(towers, '[]') AS towers, count,
       (1000 * win // count) / 10 AS winrate, least(players, player_cap) AS nbplayers, win,
       advantage_sum / count AS strength, league, ctrophy
FROM subset_totals LEFT JOIN breakdown_entries USING (id), run_settings
WHERE count >= min_count AND players >= min_players

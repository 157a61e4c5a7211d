-- needs: line_verdicts
SELECT line_id, side, date, ts, game, mode, coalesce(round, 0) AS round, type, coalesce(winner, 0) AS winner,
       p.utag AS utag, p.ctag AS ctag, coalesce(p.trophies, 0) AS trophies, coalesce(p.ctrophies, 0) AS ctrophies,
       coalesce(p.exp, 0) AS exp, coalesce(p.league, 0) AS league, coalesce(p.bestleague, 0) AS bestleague,
       p.deck AS deck, p.evo AS evo, p.tower AS tower, coalesce(p.strength, 0) AS strength,
       coalesce(p.elixir, 0) AS elixir, coalesce(p.touch, 0) AS touch, coalesce(p.score, 0) AS score,
       if(warclan IS NULL, NULL, coalesce(warclan.day, 0)) AS war_day,
       if(warclan IS NULL, NULL, coalesce(warclan.hour_seg, 0)) AS war_hour_seg,
       warclan.period AS war_period, warclan.training[side + 1] AS war_training
FROM (
    SELECT line_id, side, ts, unnest(record), record.players[side + 1] AS p
    FROM line_verdicts, (VALUES (0), (1)) sides(side)
    WHERE verdict = 'accepted'
)

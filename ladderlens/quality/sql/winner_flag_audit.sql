-- needs: line_verdicts
SELECT flag,
       CASE WHEN crowns[1] > crowns[2] THEN 'side0' WHEN crowns[1] < crowns[2] THEN 'side1'
            WHEN crowns[1] = crowns[2] THEN 'level' ELSE 'unknown' END AS crown_lead,
       count(*) AS lines, count(*) / sum(count(*)) OVER (PARTITION BY flag) AS share
FROM (
    SELECT coalesce(record.winner::VARCHAR, 'absent') AS flag,
           list_transform(json_extract(document, ['$.players[0].crown', '$.players[1].crown']),
                          lambda crown: if(json_type(crown) LIKE '%BIGINT', TRY_CAST(crown AS BIGINT), NULL)) AS crowns
    FROM line_verdicts
    WHERE verdict = 'accepted'
)
GROUP BY flag, crown_lead

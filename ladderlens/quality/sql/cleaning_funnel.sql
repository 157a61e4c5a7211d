-- needs: valid_sightings, dedup_exact, sighting_chains, kept_battles
SELECT make_timestamp(epoch_us(battles.collected_at))::DATE AS day, count(*) AS sightings,
       count(valid_sightings.rec_id) AS valid, count(dedup_exact.rec_id) AS after_exact,
       count(sighting_chains.rec_id) AS after_time, count(kept.rec_id) AS clean,
       count(*) FILTER (NOT kept.complete) AS fail_deck, count(*) FILTER (kept.gap > 0.75) AS fail_strength,
       count(*) FILTER (NOT kept.active) AS fail_touch, count(*) FILTER (kept.lower_league < 6) AS fail_league,
       count(*) FILTER (kept.complete AND kept.gap <= 0.75 AND kept.active AND kept.lower_league >= 6) AS eligible
FROM battles
LEFT JOIN valid_sightings USING (rec_id)
LEFT JOIN dedup_exact USING (rec_id)
LEFT JOIN sighting_chains USING (rec_id)
LEFT JOIN kept_battles kept USING (rec_id)
GROUP BY 1

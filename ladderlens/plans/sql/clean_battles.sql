-- needs: kept_battles
SELECT rec_id, ts, round, winner, utag0, utag1 FROM kept_battles

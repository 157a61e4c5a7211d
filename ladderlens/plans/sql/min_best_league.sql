-- needs: kept_battles
SELECT rec_id, bestleague0, bestleague1 FROM kept_battles WHERE lower_league >= 6

-- needs: kept_battles
SELECT rec_id, touch0, touch1 FROM kept_battles WHERE active

-- needs: kept_battles
SELECT rec_id, deck0, deck1 FROM kept_battles WHERE complete

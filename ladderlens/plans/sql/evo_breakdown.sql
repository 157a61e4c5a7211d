-- needs: winrate_rounded
SELECT deck_id, code, count, won FROM winrate_rounded WHERE part = 'evo'

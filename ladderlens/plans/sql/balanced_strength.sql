-- needs: kept_battles
SELECT rec_id, strength0, strength1 FROM kept_battles WHERE gap <= 0.75

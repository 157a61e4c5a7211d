-- needs: min_support
SELECT k, id, count, win, row_number() OVER (ORDER BY win / count DESC, count DESC, id) AS place FROM min_support

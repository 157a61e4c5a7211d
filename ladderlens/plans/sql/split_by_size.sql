-- needs: min_support
SELECT (length(id) // 2)::INT AS k, id, count, win, nbplayers FROM min_support

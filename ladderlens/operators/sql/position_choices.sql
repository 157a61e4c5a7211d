-- Every non-empty choice of the eight deck positions.
SELECT bit_count(mask)::INT AS k, list_filter(range(1, 9), lambda slot: (mask >> (slot - 1)) & 1 = 1) AS slots
FROM range(1, 256) masks(mask)

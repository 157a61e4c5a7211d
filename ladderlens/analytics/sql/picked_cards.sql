-- Each request once, with its distinct codes.
SELECT DISTINCT request_id, list_sort(list_distinct(regexp_extract_all(coalesce(picks, ''), '(?s)..'))) AS picked
FROM deck_requests

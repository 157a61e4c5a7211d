WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) - 1 AS place
    FROM documents
), windows AS (
    SELECT doc_id, place, [line, lead(line) OVER own, lead(line, 2) OVER own] AS three
    FROM lines
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place FROM windows
    WHERE three[3] IS NOT NULL AND regexp_matches(array_to_string(three, ''), '[^ \t\r]')
    QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2]) AS place FROM later
), runs AS (
    SELECT doc_id, min(place) AS start, count(*) AS size
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM covered)
    GROUP BY doc_id, run
), removed AS (
    SELECT doc_id, sum(size)::BIGINT AS n_removed, string_agg(start || ':' || start + size, ',' ORDER BY start) AS spans
    FROM runs GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS clean_text
    FROM lines ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(len(string_split(text, chr(10))), 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(spans, '') AS spans, if(text IS NULL, NULL, coalesce(clean_text, '')) AS clean_text
FROM documents LEFT JOIN removed USING (doc_id) LEFT JOIN kept USING (doc_id)

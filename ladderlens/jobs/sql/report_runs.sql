SELECT * FROM (VALUES
    ('old', TIMESTAMP '2024-11-18', TIMESTAMP '2024-09-26 09:00:00'),
    ('new', TIMESTAMP 'infinity', TIMESTAMP '2024-09-30')
) runs(run, known_before, cutoff)

-- The export with missing markers as NULL.
SELECT * FROM clean

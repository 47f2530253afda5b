-- Stored years whose leap flag is missing or wrong.
SELECT year, is_leap, (year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0)) AS expected
FROM year_dim
WHERE is_leap IS NULL OR is_leap <> (year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0))

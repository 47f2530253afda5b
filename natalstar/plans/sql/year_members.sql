-- Distinct staged years with their leap flag.
SELECT DISTINCT year, (year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0)) AS is_leap
FROM birth_staging WHERE year IS NOT NULL

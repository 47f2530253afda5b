-- Staged years the stored year dimension lacks.
SELECT year, (year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0)) AS is_leap, COUNT(*) AS rows
FROM birth_staging
WHERE year IS NOT NULL AND year NOT IN (SELECT year FROM year_dim)
GROUP BY 1

-- Gender codes other than M and F, per source.
SELECT 'staging' AS source, gender AS code, COUNT(*) AS rows
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM birth_staging)
WHERE gender IS NULL OR gender NOT IN ('M', 'F') GROUP BY 2
UNION ALL
SELECT 'fact', gender, COUNT(*) FROM birth_fact
WHERE gender IS NULL OR gender NOT IN ('M', 'F') GROUP BY 2

-- Files, distinct lines and births received per UTC day.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM birth_staging)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, COUNT(DISTINCT source_file) AS files,
       COUNT(*) AS rows, CAST(SUM(births) AS BIGINT) AS births
FROM lines GROUP BY 1

-- Files and distinct lines received per area name and UTC month.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM birth_staging)
SELECT rtrim(state) AS state, CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month,
       COUNT(DISTINCT source_file) AS files, COUNT(*) AS rows
FROM lines GROUP BY 1, 2

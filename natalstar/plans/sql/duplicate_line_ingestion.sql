-- Files with lines ingested more than once.
SELECT source_file, CAST(COUNT(*) AS INTEGER) AS duplicated_lines,
       CAST(SUM(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT source_file, line_no, COUNT(*) AS n FROM birth_staging GROUP BY 1, 2)
WHERE n > 1 GROUP BY 1

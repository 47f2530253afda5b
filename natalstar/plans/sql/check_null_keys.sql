-- Staged lines with NULL in a key or lookup column, per column.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM birth_staging),
     v AS (
    SELECT 'state' AS column_name, source_file FROM lines WHERE state IS NULL
    UNION ALL SELECT 'year', source_file FROM lines WHERE year IS NULL
    UNION ALL SELECT 'gender', source_file FROM lines WHERE gender IS NULL
    UNION ALL SELECT 'mother_education_level', source_file FROM lines
              WHERE mother_education_level IS NULL
    UNION ALL SELECT 'state_abbreviation', source_file FROM lines WHERE state_abbreviation IS NULL
    UNION ALL SELECT 'education_level_code', source_file FROM lines
              WHERE education_level_code IS NULL)
SELECT column_name, COUNT(*) AS null_rows, COUNT(DISTINCT source_file) AS files
FROM v GROUP BY 1

-- Staged text values longer than their declared width (trailing blanks ignored).
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM birth_staging),
     v AS (
    SELECT 'state' AS column_name, state AS value, source_file, line_no, 30 AS width FROM lines
    UNION ALL SELECT 'state_abbreviation', state_abbreviation, source_file, line_no, 10 FROM lines
    UNION ALL SELECT 'gender', gender, source_file, line_no, 1 FROM lines
    UNION ALL SELECT 'mother_education_level', mother_education_level, source_file, line_no, 100
              FROM lines
    UNION ALL SELECT 'education_level_code', education_level_code, source_file, line_no, 10
              FROM lines)
SELECT column_name, value, CAST(length(rtrim(value)) AS INTEGER) AS length, COUNT(*) AS rows
FROM v WHERE length(rtrim(value)) > width
GROUP BY 1, 2

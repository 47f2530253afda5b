-- Per file: distinct lines and how many break each row-level load rule.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM birth_staging),
     f AS (
    SELECT source_file,
           CAST(COUNT(*) AS INTEGER) AS rows,
           CAST(COUNT(*) FILTER (WHERE state IS NULL OR year IS NULL OR gender IS NULL
                                 OR mother_education_level IS NULL) AS INTEGER) AS null_key,
           CAST(COUNT(*) FILTER (WHERE COALESCE(length(rtrim(state)) > 30 OR length(rtrim(state_abbreviation)) > 10 OR length(rtrim(gender)) > 1 OR length(rtrim(mother_education_level)) > 100 OR length(rtrim(education_level_code)) > 10, false)) AS INTEGER) AS too_long,
           CAST(COUNT(*) FILTER (WHERE (mother_average_age IS NOT NULL AND (isnan(mother_average_age) OR isinf(mother_average_age))) OR (average_birth_weight IS NOT NULL AND (isnan(average_birth_weight) OR isinf(average_birth_weight))))
                AS INTEGER) AS non_finite
    FROM lines GROUP BY 1)
SELECT *, null_key + too_long + non_finite = 0 AS clean FROM f

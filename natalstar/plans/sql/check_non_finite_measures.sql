-- Staged lines whose age or weight is NaN or infinite.
SELECT DISTINCT source_file, line_no,
       CASE WHEN (mother_average_age IS NOT NULL AND (isnan(mother_average_age) OR isinf(mother_average_age))) AND (average_birth_weight IS NOT NULL AND (isnan(average_birth_weight) OR isinf(average_birth_weight))) THEN 'both'
            WHEN (mother_average_age IS NOT NULL AND (isnan(mother_average_age) OR isinf(mother_average_age))) THEN 'age' ELSE 'weight' END AS bad_column
FROM birth_staging
WHERE (mother_average_age IS NOT NULL AND (isnan(mother_average_age) OR isinf(mother_average_age))) OR (average_birth_weight IS NOT NULL AND (isnan(average_birth_weight) OR isinf(average_birth_weight)))

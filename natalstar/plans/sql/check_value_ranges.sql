-- Finite staged measures outside plausible ranges.
SELECT DISTINCT source_file, line_no, 'births' AS column_name, CAST(births AS DOUBLE) AS value
FROM birth_staging WHERE births < 0
UNION
SELECT DISTINCT source_file, line_no, 'age', mother_average_age
FROM birth_staging
WHERE (mother_average_age IS NOT NULL AND NOT isnan(mother_average_age) AND NOT isinf(mother_average_age)) AND (mother_average_age < 10 OR mother_average_age > 60)
UNION
SELECT DISTINCT source_file, line_no, 'weight', average_birth_weight
FROM birth_staging
WHERE (average_birth_weight IS NOT NULL AND NOT isnan(average_birth_weight) AND NOT isinf(average_birth_weight))
  AND (average_birth_weight < 300 OR average_birth_weight > 99999)

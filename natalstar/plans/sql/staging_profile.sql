-- Rows, NULLs, distinct values and range of every staging column.
SELECT 'source_file' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(source_file) AS nulls,
       COUNT(DISTINCT source_file) AS distinct_values,
       CAST(min(source_file) AS VARCHAR) AS min_value, CAST(max(source_file) AS VARCHAR) AS max_value
FROM birth_staging
UNION ALL
SELECT 'line_no' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(line_no) AS nulls,
       COUNT(DISTINCT line_no) AS distinct_values,
       CAST(min(line_no) AS VARCHAR) AS min_value, CAST(max(line_no) AS VARCHAR) AS max_value
FROM birth_staging
UNION ALL
SELECT 'received_at' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(received_at) AS nulls,
       COUNT(DISTINCT received_at) AS distinct_values,
       strftime(timezone('UTC', min(received_at)), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(timezone('UTC', max(received_at)), '%Y-%m-%d %H:%M:%S') AS max_value
FROM birth_staging
UNION ALL
SELECT 'state' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(state) AS nulls,
       COUNT(DISTINCT state) AS distinct_values,
       CAST(min(state) AS VARCHAR) AS min_value, CAST(max(state) AS VARCHAR) AS max_value
FROM birth_staging
UNION ALL
SELECT 'state_abbreviation' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(state_abbreviation) AS nulls,
       COUNT(DISTINCT state_abbreviation) AS distinct_values,
       CAST(min(state_abbreviation) AS VARCHAR) AS min_value, CAST(max(state_abbreviation) AS VARCHAR) AS max_value
FROM birth_staging
UNION ALL
SELECT 'year' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(year) AS nulls,
       COUNT(DISTINCT year) AS distinct_values,
       CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value
FROM birth_staging
UNION ALL
SELECT 'gender' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(gender) AS nulls,
       COUNT(DISTINCT gender) AS distinct_values,
       CAST(min(gender) AS VARCHAR) AS min_value, CAST(max(gender) AS VARCHAR) AS max_value
FROM birth_staging
UNION ALL
SELECT 'mother_education_level' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(mother_education_level) AS nulls,
       COUNT(DISTINCT mother_education_level) AS distinct_values,
       CAST(min(mother_education_level) AS VARCHAR) AS min_value, CAST(max(mother_education_level) AS VARCHAR) AS max_value
FROM birth_staging
UNION ALL
SELECT 'education_level_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(education_level_code) AS nulls,
       COUNT(DISTINCT education_level_code) AS distinct_values,
       CAST(min(education_level_code) AS VARCHAR) AS min_value, CAST(max(education_level_code) AS VARCHAR) AS max_value
FROM birth_staging
UNION ALL
SELECT 'births' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(births) AS nulls,
       COUNT(DISTINCT births) AS distinct_values,
       CAST(min(births) AS VARCHAR) AS min_value, CAST(max(births) AS VARCHAR) AS max_value
FROM birth_staging
UNION ALL
SELECT 'mother_average_age' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(mother_average_age) AS nulls,
       COUNT(DISTINCT CASE WHEN mother_average_age = 0 THEN 0 ELSE mother_average_age END) AS distinct_values,
       CASE WHEN isnan(COALESCE(min(mother_average_age) FILTER (WHERE NOT isnan(mother_average_age)), CASE WHEN count(*) FILTER (WHERE isnan(mother_average_age)) > 0 THEN 'NaN'::DOUBLE END)) THEN 'nan' WHEN COALESCE(min(mother_average_age) FILTER (WHERE NOT isnan(mother_average_age)), CASE WHEN count(*) FILTER (WHERE isnan(mother_average_age)) > 0 THEN 'NaN'::DOUBLE END) = 'inf'::DOUBLE THEN 'inf' WHEN COALESCE(min(mother_average_age) FILTER (WHERE NOT isnan(mother_average_age)), CASE WHEN count(*) FILTER (WHERE isnan(mother_average_age)) > 0 THEN 'NaN'::DOUBLE END) = '-inf'::DOUBLE THEN '-inf' ELSE CAST(COALESCE(min(mother_average_age) FILTER (WHERE NOT isnan(mother_average_age)), CASE WHEN count(*) FILTER (WHERE isnan(mother_average_age)) > 0 THEN 'NaN'::DOUBLE END) AS VARCHAR) END AS min_value, CASE WHEN isnan(CASE WHEN count(*) FILTER (WHERE isnan(mother_average_age)) > 0 THEN 'NaN'::DOUBLE ELSE max(mother_average_age) END) THEN 'nan' WHEN CASE WHEN count(*) FILTER (WHERE isnan(mother_average_age)) > 0 THEN 'NaN'::DOUBLE ELSE max(mother_average_age) END = 'inf'::DOUBLE THEN 'inf' WHEN CASE WHEN count(*) FILTER (WHERE isnan(mother_average_age)) > 0 THEN 'NaN'::DOUBLE ELSE max(mother_average_age) END = '-inf'::DOUBLE THEN '-inf' ELSE CAST(CASE WHEN count(*) FILTER (WHERE isnan(mother_average_age)) > 0 THEN 'NaN'::DOUBLE ELSE max(mother_average_age) END AS VARCHAR) END AS max_value
FROM birth_staging
UNION ALL
SELECT 'average_birth_weight' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(average_birth_weight) AS nulls,
       COUNT(DISTINCT CASE WHEN average_birth_weight = 0 THEN 0 ELSE average_birth_weight END) AS distinct_values,
       CASE WHEN isnan(COALESCE(min(average_birth_weight) FILTER (WHERE NOT isnan(average_birth_weight)), CASE WHEN count(*) FILTER (WHERE isnan(average_birth_weight)) > 0 THEN 'NaN'::DOUBLE END)) THEN 'nan' WHEN COALESCE(min(average_birth_weight) FILTER (WHERE NOT isnan(average_birth_weight)), CASE WHEN count(*) FILTER (WHERE isnan(average_birth_weight)) > 0 THEN 'NaN'::DOUBLE END) = 'inf'::DOUBLE THEN 'inf' WHEN COALESCE(min(average_birth_weight) FILTER (WHERE NOT isnan(average_birth_weight)), CASE WHEN count(*) FILTER (WHERE isnan(average_birth_weight)) > 0 THEN 'NaN'::DOUBLE END) = '-inf'::DOUBLE THEN '-inf' ELSE CAST(COALESCE(min(average_birth_weight) FILTER (WHERE NOT isnan(average_birth_weight)), CASE WHEN count(*) FILTER (WHERE isnan(average_birth_weight)) > 0 THEN 'NaN'::DOUBLE END) AS VARCHAR) END AS min_value, CASE WHEN isnan(CASE WHEN count(*) FILTER (WHERE isnan(average_birth_weight)) > 0 THEN 'NaN'::DOUBLE ELSE max(average_birth_weight) END) THEN 'nan' WHEN CASE WHEN count(*) FILTER (WHERE isnan(average_birth_weight)) > 0 THEN 'NaN'::DOUBLE ELSE max(average_birth_weight) END = 'inf'::DOUBLE THEN 'inf' WHEN CASE WHEN count(*) FILTER (WHERE isnan(average_birth_weight)) > 0 THEN 'NaN'::DOUBLE ELSE max(average_birth_weight) END = '-inf'::DOUBLE THEN '-inf' ELSE CAST(CASE WHEN count(*) FILTER (WHERE isnan(average_birth_weight)) > 0 THEN 'NaN'::DOUBLE ELSE max(average_birth_weight) END AS VARCHAR) END AS max_value
FROM birth_staging

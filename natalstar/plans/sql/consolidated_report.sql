-- Typed consolidated report over the first 100 calendar years.
WITH bounds AS (
    SELECT MIN(year) AS lo, LEAST(MIN(year) + 100 - 1, MAX(year)) AS hi FROM year_dim
), facts AS (
    SELECT f.* FROM birth_fact f, bounds WHERE f.year BETWEEN bounds.lo AND bounds.hi
), sections AS (
    SELECT f.year, 1 AS rank, 'state' AS section, rtrim(s.state_name) AS label,
           CAST(SUM(f.births) AS BIGINT) AS total,
       CAST(round_even(CAST(printf('%.15g', AVG(f.age)) AS DOUBLE), 0) AS INTEGER) AS avg_age,
       CAST(round_even(CAST(printf('%.15g', MIN(f.age)) AS DOUBLE), 0) AS INTEGER) AS min_age,
       CAST(round_even(CAST(printf('%.15g', MAX(f.age)) AS DOUBLE), 0) AS INTEGER) AS max_age,
       TRY_CAST(printf('%.15g', AVG(f.weight) / 1000) AS DECIMAL(5,3)) AS avg_weight,
       TRY_CAST(printf('%.15g', MIN(f.weight) / 1000) AS DECIMAL(5,3)) AS min_weight,
       TRY_CAST(printf('%.15g', MAX(f.weight) / 1000) AS DECIMAL(5,3)) AS max_weight
    FROM facts f JOIN state_dim s ON f.state_id = s.state_id
    GROUP BY f.year, rtrim(s.state_name)
    HAVING SUM(f.births) >= 200000
    UNION ALL
    SELECT year, 2, 'gender', CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END,
           CAST(SUM(births) AS BIGINT) AS total,
       CAST(round_even(CAST(printf('%.15g', AVG(age)) AS DOUBLE), 0) AS INTEGER) AS avg_age,
       CAST(round_even(CAST(printf('%.15g', MIN(age)) AS DOUBLE), 0) AS INTEGER) AS min_age,
       CAST(round_even(CAST(printf('%.15g', MAX(age)) AS DOUBLE), 0) AS INTEGER) AS max_age,
       TRY_CAST(printf('%.15g', AVG(weight) / 1000) AS DECIMAL(5,3)) AS avg_weight,
       TRY_CAST(printf('%.15g', MIN(weight) / 1000) AS DECIMAL(5,3)) AS min_weight,
       TRY_CAST(printf('%.15g', MAX(weight) / 1000) AS DECIMAL(5,3)) AS max_weight
    FROM facts
    GROUP BY 1, 4
    UNION ALL
    SELECT f.year, 3, 'education', rtrim(e.education_name),
           CAST(SUM(f.births) AS BIGINT) AS total,
       CAST(round_even(CAST(printf('%.15g', AVG(f.age)) AS DOUBLE), 0) AS INTEGER) AS avg_age,
       CAST(round_even(CAST(printf('%.15g', MIN(f.age)) AS DOUBLE), 0) AS INTEGER) AS min_age,
       CAST(round_even(CAST(printf('%.15g', MAX(f.age)) AS DOUBLE), 0) AS INTEGER) AS max_age,
       TRY_CAST(printf('%.15g', AVG(f.weight) / 1000) AS DECIMAL(5,3)) AS avg_weight,
       TRY_CAST(printf('%.15g', MIN(f.weight) / 1000) AS DECIMAL(5,3)) AS min_weight,
       TRY_CAST(printf('%.15g', MAX(f.weight) / 1000) AS DECIMAL(5,3)) AS max_weight
    FROM facts f JOIN education_dim e ON f.education_id = e.education_id
    GROUP BY f.year, rtrim(e.education_name)
    HAVING rtrim(e.education_name) <> 'Unknown or Not Stated'
    UNION ALL
    SELECT f.year, 4, 'total', NULL,
           CAST(SUM(f.births) AS BIGINT) AS total,
       CAST(round_even(CAST(printf('%.15g', AVG(f.age)) AS DOUBLE), 0) AS INTEGER) AS avg_age,
       CAST(round_even(CAST(printf('%.15g', MIN(f.age)) AS DOUBLE), 0) AS INTEGER) AS min_age,
       CAST(round_even(CAST(printf('%.15g', MAX(f.age)) AS DOUBLE), 0) AS INTEGER) AS max_age,
       TRY_CAST(printf('%.15g', AVG(f.weight) / 1000) AS DECIMAL(5,3)) AS avg_weight,
       TRY_CAST(printf('%.15g', MIN(f.weight) / 1000) AS DECIMAL(5,3)) AS min_weight,
       TRY_CAST(printf('%.15g', MAX(f.weight) / 1000) AS DECIMAL(5,3)) AS max_weight
    FROM facts f JOIN year_dim y ON f.year = y.year
    GROUP BY f.year
)
SELECT year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY rank, label DESC NULLS FIRST) AS INTEGER)
           AS position,
       section, label, total, avg_age, min_age, max_age, avg_weight, min_weight, max_weight
FROM sections

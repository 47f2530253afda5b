-- Seven measures per year and education level, without the unknown level.
SELECT f.year, rtrim(e.education_name) AS education_name,
       CAST(SUM(f.births) AS BIGINT) AS total,
       CAST(round_even(CAST(printf('%.15g', AVG(f.age)) AS DOUBLE), 0) AS INTEGER) AS avg_age,
       CAST(round_even(CAST(printf('%.15g', MIN(f.age)) AS DOUBLE), 0) AS INTEGER) AS min_age,
       CAST(round_even(CAST(printf('%.15g', MAX(f.age)) AS DOUBLE), 0) AS INTEGER) AS max_age,
       TRY_CAST(printf('%.15g', AVG(f.weight) / 1000) AS DECIMAL(5,3)) AS avg_weight,
       TRY_CAST(printf('%.15g', MIN(f.weight) / 1000) AS DECIMAL(5,3)) AS min_weight,
       TRY_CAST(printf('%.15g', MAX(f.weight) / 1000) AS DECIMAL(5,3)) AS max_weight
FROM birth_fact f JOIN education_dim e ON f.education_id = e.education_id
GROUP BY 1, 2
HAVING rtrim(e.education_name) <> 'Unknown or Not Stated'

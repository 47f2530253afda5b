-- Seven measures per year and decoded gender; other codes form one NULL group.
SELECT year, CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS label,
       CAST(SUM(births) AS BIGINT) AS total,
       CAST(round_even(CAST(printf('%.15g', AVG(age)) AS DOUBLE), 0) AS INTEGER) AS avg_age,
       CAST(round_even(CAST(printf('%.15g', MIN(age)) AS DOUBLE), 0) AS INTEGER) AS min_age,
       CAST(round_even(CAST(printf('%.15g', MAX(age)) AS DOUBLE), 0) AS INTEGER) AS max_age,
       TRY_CAST(printf('%.15g', AVG(weight) / 1000) AS DECIMAL(5,3)) AS avg_weight,
       TRY_CAST(printf('%.15g', MIN(weight) / 1000) AS DECIMAL(5,3)) AS min_weight,
       TRY_CAST(printf('%.15g', MAX(weight) / 1000) AS DECIMAL(5,3)) AS max_weight
FROM birth_fact
GROUP BY 1, 2

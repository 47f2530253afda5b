-- Areas with at least 200000 births in the first stored year.
WITH agg AS (
    SELECT rtrim(s.state_name) AS state_name,
           CAST(SUM(f.births) AS BIGINT) AS total,
       CAST(round_even(CAST(printf('%.15g', AVG(f.age)) AS DOUBLE), 0) AS INTEGER) AS avg_age,
       CAST(round_even(CAST(printf('%.15g', MIN(f.age)) AS DOUBLE), 0) AS INTEGER) AS min_age,
       CAST(round_even(CAST(printf('%.15g', MAX(f.age)) AS DOUBLE), 0) AS INTEGER) AS max_age,
       TRY_CAST(printf('%.15g', AVG(f.weight) / 1000) AS DECIMAL(5,3)) AS avg_weight,
       TRY_CAST(printf('%.15g', MIN(f.weight) / 1000) AS DECIMAL(5,3)) AS min_weight,
       TRY_CAST(printf('%.15g', MAX(f.weight) / 1000) AS DECIMAL(5,3)) AS max_weight
    FROM birth_fact f JOIN state_dim s ON f.state_id = s.state_id
    WHERE f.year = (SELECT MIN(year) FROM year_dim)
    GROUP BY 1
    HAVING SUM(f.births) >= 200000
)
SELECT CAST(row_number() OVER (ORDER BY state_name DESC) AS INTEGER) AS position, *
FROM agg

-- Fact keys missing from their dimension.
SELECT 'state' AS dimension, state_id AS missing_key, COUNT(*) AS fact_rows FROM birth_fact
WHERE state_id NOT IN (SELECT state_id FROM state_dim) GROUP BY 2
UNION ALL
SELECT 'education', education_id, COUNT(*) FROM birth_fact
WHERE education_id NOT IN (SELECT education_id FROM education_dim) GROUP BY 2
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), COUNT(*) FROM birth_fact
WHERE year NOT IN (SELECT year FROM year_dim) GROUP BY 2

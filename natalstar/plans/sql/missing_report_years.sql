-- Calendar years inside the stored range without facts.
SELECT CAST(g.year AS INTEGER) AS year, g.year IN (SELECT year FROM year_dim) AS in_year_dim
FROM (SELECT unnest(range((SELECT MIN(year) FROM year_dim), (SELECT MAX(year) FROM year_dim) + 1))
          AS year) g
WHERE g.year NOT IN (SELECT year FROM birth_fact)

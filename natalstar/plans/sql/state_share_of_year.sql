-- Each area's share of its year's births.
WITH t AS (SELECT state_id, year, CAST(SUM(births) AS BIGINT) AS births FROM birth_fact GROUP BY 1, 2),
     y AS (SELECT year, CAST(SUM(births) AS BIGINT) AS year_births FROM t GROUP BY 1)
SELECT t.state_id, t.year, t.births, y.year_births,
       CASE WHEN y.year_births <> 0 THEN t.births / y.year_births END AS share
FROM t JOIN y USING (year)

-- Running total of births per area.
WITH t AS (SELECT state_id, year, CAST(COALESCE(SUM(births), 0) AS BIGINT) AS births
           FROM birth_fact GROUP BY 1, 2)
SELECT state_id, year, births,
       CAST(SUM(births) OVER (PARTITION BY state_id ORDER BY year) AS BIGINT) AS cumulative
FROM t

-- Mean of non-NULL yearly births over year-2 .. year, per area.
WITH t AS (SELECT state_id, year, CAST(SUM(births) AS BIGINT) AS births FROM birth_fact GROUP BY 1, 2)
SELECT state_id, year,
       CAST(COUNT(births) OVER w AS INTEGER) AS years_present,
       AVG(births) OVER w AS avg3
FROM t
WINDOW w AS (PARTITION BY state_id ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)

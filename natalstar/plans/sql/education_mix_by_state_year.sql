-- Share of each area-year's births by education level.
WITH t AS (SELECT state_id, year, education_id, CAST(SUM(births) AS BIGINT) AS births
           FROM birth_fact GROUP BY 1, 2, 3)
SELECT state_id, year, education_id, births,
       CASE WHEN SUM(births) OVER (PARTITION BY state_id, year) <> 0
            THEN births / SUM(births) OVER (PARTITION BY state_id, year) END AS share
FROM t

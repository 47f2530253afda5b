-- Births rolled up from (area, decade, year) to (area, decade), (area) and all.
SELECT CAST(CASE GROUPING(state_id, decade, year) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2
                 ELSE 3 END AS INTEGER) AS level,
       state_id, CAST(decade AS INTEGER) AS decade, CAST(year AS INTEGER) AS year,
       CAST(SUM(births) AS BIGINT) AS births
FROM (SELECT *, year - year % 10 AS decade FROM birth_fact)
GROUP BY ROLLUP (state_id, decade, year)

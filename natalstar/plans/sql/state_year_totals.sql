-- Births and fact rows per area and year.
SELECT state_id, year, CAST(SUM(births) AS BIGINT) AS births, COUNT(*) AS cells
FROM birth_fact GROUP BY 1, 2

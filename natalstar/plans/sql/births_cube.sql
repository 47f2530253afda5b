-- Births and fact rows for every subset of (year, area, education, gender).
SELECT CAST(GROUPING(year, state_id, education_id, gender) AS INTEGER) AS level,
       year, state_id, education_id, gender,
       CAST(SUM(births) AS BIGINT) AS births, COUNT(*) AS rows
FROM birth_fact
GROUP BY CUBE (year, state_id, education_id, gender)

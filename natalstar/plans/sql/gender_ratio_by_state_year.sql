-- Male births per 100 female births per area and year.
WITH t AS (
    SELECT state_id, year,
           CAST(COALESCE(SUM(CASE WHEN gender = 'M' THEN births END), 0) AS BIGINT) AS male_births,
           CAST(COALESCE(SUM(CASE WHEN gender = 'F' THEN births END), 0) AS BIGINT) AS female_births
    FROM birth_fact GROUP BY 1, 2)
SELECT *, CASE WHEN female_births <> 0 THEN 100 * male_births / female_births END AS ratio
FROM t

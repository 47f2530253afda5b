-- Births against the previous calendar year per area.
WITH t AS (SELECT state_id, year, CAST(SUM(births) AS BIGINT) AS births FROM birth_fact GROUP BY 1, 2)
SELECT t.state_id, t.year, t.births, p.births AS prev_births, t.births - p.births AS change,
       CASE WHEN p.births <> 0 THEN 100 * (t.births - p.births) / p.births END AS change_pct
FROM t LEFT JOIN t p ON p.state_id = t.state_id AND p.year = t.year - 1

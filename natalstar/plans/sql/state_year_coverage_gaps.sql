-- Years missing inside each area's span of fact years.
WITH spans AS (SELECT state_id, MIN(year) AS span_start, MAX(year) AS span_end
               FROM birth_fact GROUP BY 1),
     cal AS (SELECT state_id, span_start, span_end,
                    unnest(range(span_start, span_end + 1)) AS y FROM spans)
SELECT state_id, CAST(y AS INTEGER) AS missing_year, span_start, span_end
FROM cal
WHERE (state_id, y) NOT IN (SELECT state_id, year FROM birth_fact)

-- Exact nearest-rank percentiles of area totals per year.
WITH t AS (SELECT state_id, year, CAST(SUM(births) AS BIGINT) AS births FROM birth_fact GROUP BY 1, 2),
     r AS (SELECT year, births,
                  row_number() OVER (PARTITION BY year ORDER BY births, state_id) AS pos,
                  COUNT(*) OVER (PARTITION BY year) AS n
           FROM t WHERE births IS NOT NULL)
SELECT year, CAST(MAX(n) AS INTEGER) AS areas,
       MAX(CASE WHEN pos = CEIL(0.5 * n) THEN births END) AS p50,
       MAX(CASE WHEN pos = CEIL(0.9 * n) THEN births END) AS p90,
       MAX(CASE WHEN pos = CEIL(0.99 * n) THEN births END) AS p99,
       MAX(births) AS max_total
FROM r GROUP BY year

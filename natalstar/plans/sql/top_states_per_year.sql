-- The ten areas with most births per year.
WITH t AS (SELECT state_id, year, CAST(SUM(births) AS BIGINT) AS births FROM birth_fact GROUP BY 1, 2),
     r AS (SELECT year, state_id, births,
                  row_number() OVER (PARTITION BY year ORDER BY births DESC, state_id) AS rank
           FROM t WHERE births IS NOT NULL)
SELECT r.year, CAST(r.rank AS INTEGER) AS rank, r.state_id, n.state_name, r.births
FROM r LEFT JOIN (SELECT state_id, rtrim(state_name) AS state_name FROM state_dim) n USING (state_id)
WHERE r.rank <= 10

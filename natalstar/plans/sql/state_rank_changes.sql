-- Rank of each area by births within its year and its move from the year before.
WITH t AS (SELECT state_id, year, CAST(SUM(births) AS BIGINT) AS births FROM birth_fact GROUP BY 1, 2),
     r AS (SELECT state_id, year,
                  CAST(row_number() OVER (PARTITION BY year ORDER BY births DESC, state_id)
                       AS INTEGER) AS rank
           FROM t WHERE births IS NOT NULL)
SELECT r.state_id, r.year, r.rank, p.rank AS prev_rank, CAST(p.rank - r.rank AS INTEGER) AS moved
FROM r LEFT JOIN r p ON p.state_id = r.state_id AND p.year = r.year - 1

-- Stored facts for publication: small cells hidden, and a second one where the total would reveal a single one.
WITH cells AS (
    SELECT state_id, year, education_id, gender, CAST(sum(births) AS BIGINT) AS births
    FROM (SELECT DISTINCT * FROM birth_fact) GROUP BY ALL
), single AS (
    SELECT state_id, year FROM cells WHERE births BETWEEN 1 AND 9 GROUP BY ALL HAVING count(*) = 1
), second AS (
    SELECT state_id, year, education_id, gender FROM cells SEMI JOIN single USING (state_id, year)
    WHERE births >= 10
    QUALIFY row_number() OVER (PARTITION BY state_id, year ORDER BY births, education_id, gender) = 1
)
SELECT c.state_id, c.year, c.education_id, c.gender,
       CASE WHEN births IS NULL THEN 'missing' WHEN births BETWEEN 1 AND 9 THEN 'small'
            WHEN s.state_id IS NOT NULL THEN 'complementary' ELSE 'shown' END AS status,
       CASE WHEN births NOT BETWEEN 1 AND 9 AND s.state_id IS NULL THEN births END AS births
FROM cells c LEFT JOIN second s USING (state_id, year, education_id, gender)

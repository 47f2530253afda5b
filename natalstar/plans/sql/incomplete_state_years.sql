-- Area-years lacking some expected (education level, M/F) cell.
WITH present AS (
    SELECT state_id, year, COUNT(DISTINCT (education_id, gender)) AS present
    FROM birth_fact
    WHERE gender IN ('M', 'F') AND education_id IN (SELECT education_id FROM education_dim)
    GROUP BY 1, 2),
     sy AS (SELECT DISTINCT state_id, year FROM birth_fact)
SELECT sy.state_id, sy.year, CAST(COALESCE(p.present, 0) AS INTEGER) AS present,
       CAST(2 * (SELECT COUNT(DISTINCT education_id) FROM education_dim) - COALESCE(p.present, 0)
            AS INTEGER) AS missing
FROM sy LEFT JOIN present p USING (state_id, year)
WHERE 2 * (SELECT COUNT(DISTINCT education_id) FROM education_dim) - COALESCE(p.present, 0) > 0

-- Cells delivered by several files: first and latest births.
WITH c AS (SELECT *, rtrim(state) AS c_state, rtrim(mother_education_level) AS c_education
    FROM birth_staging
    WHERE state IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL
      AND mother_education_level IS NOT NULL)
SELECT c_state AS state, year, gender, c_education AS education,
       CAST(COUNT(DISTINCT source_file) AS INTEGER) AS deliveries,
       first(births ORDER BY received_at, source_file, line_no) AS first_births,
       first(births ORDER BY received_at DESC, source_file DESC, line_no DESC) AS latest_births,
       MIN(received_at) AS first_received, MAX(received_at) AS latest_received
FROM c GROUP BY 1, 2, 3, 4
HAVING COUNT(DISTINCT source_file) >= 2

-- Staged births (latest per cell) against stored births per area and year.
WITH c AS (SELECT *, rtrim(state) AS c_state, rtrim(mother_education_level) AS c_education
    FROM birth_staging
    WHERE state IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL
      AND mother_education_level IS NOT NULL),
     latest AS (SELECT c_state AS state, year,
                       first(births ORDER BY received_at DESC, source_file DESC, line_no DESC) AS births
                FROM c GROUP BY c_state, year, gender, c_education),
     names AS (SELECT rtrim(state_name) AS state, MIN(state_id) AS state_id FROM state_dim
               WHERE state_name IS NOT NULL GROUP BY 1),
     staged AS (SELECT n.state_id, l.year, CAST(SUM(l.births) AS BIGINT) AS staged_births
                FROM latest l JOIN names n USING (state) GROUP BY 1, 2),
     stored AS (SELECT state_id, year, CAST(SUM(births) AS BIGINT) AS stored_births
                FROM birth_fact GROUP BY 1, 2)
SELECT state_id, year, staged_births, stored_births, staged_births - stored_births AS difference
FROM staged JOIN stored USING (state_id, year)

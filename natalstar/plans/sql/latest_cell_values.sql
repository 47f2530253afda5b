-- Most recently received figures of every staged cell.
WITH c AS (SELECT *, rtrim(state) AS c_state, rtrim(mother_education_level) AS c_education
    FROM birth_staging
    WHERE state IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL
      AND mother_education_level IS NOT NULL)
SELECT c_state AS state, year, gender, c_education AS education,
       first(births ORDER BY received_at DESC, source_file DESC, line_no DESC) AS births,
       first(mother_average_age ORDER BY received_at DESC, source_file DESC, line_no DESC) AS mother_average_age,
       first(average_birth_weight ORDER BY received_at DESC, source_file DESC, line_no DESC) AS average_birth_weight,
       first(source_file ORDER BY received_at DESC, source_file DESC, line_no DESC) AS source_file
FROM c GROUP BY 1, 2, 3, 4

-- Stored facts merged with staged rows: each grain keeps its most recently received values;
-- a grain only stored keeps one row, the largest (births, age, weight).
WITH sn AS (SELECT rtrim(state_name) AS name, MIN(state_id) AS key FROM state_dim
            WHERE state_name IS NOT NULL GROUP BY 1),
     en AS (SELECT rtrim(education_name) AS name, MIN(education_id) AS key FROM education_dim
            WHERE education_name IS NOT NULL GROUP BY 1),
     staged AS (
    SELECT COALESCE(sn.key, rtrim(s.state_abbreviation)) AS state_id,
           COALESCE(en.key, rtrim(s.education_level_code)) AS education_id,
           s.year, s.gender, s.births, s.mother_average_age AS age,
           s.average_birth_weight AS weight, s.received_at, s.source_file, s.line_no
    FROM birth_staging s
    LEFT JOIN sn ON sn.name = rtrim(s.state)
    LEFT JOIN en ON en.name = rtrim(s.mother_education_level)
    WHERE s.state IS NOT NULL AND s.year IS NOT NULL AND s.gender IS NOT NULL
      AND s.mother_education_level IS NOT NULL
      AND NOT COALESCE(isnan(s.mother_average_age) OR isinf(s.mother_average_age), false)
      AND NOT COALESCE(isnan(s.average_birth_weight) OR isinf(s.average_birth_weight), false)),
     winners AS (
    SELECT state_id, education_id, year, gender, births, age, weight
    FROM (SELECT *, row_number() OVER (PARTITION BY state_id, education_id, year, gender
                                       ORDER BY received_at DESC, source_file DESC,
                                                line_no DESC) AS rn
          FROM staged WHERE state_id IS NOT NULL AND education_id IS NOT NULL)
    WHERE rn = 1)
SELECT * FROM winners
UNION ALL
SELECT state_id, education_id, year, gender, births, age, weight
FROM (SELECT f.*, row_number() OVER (PARTITION BY state_id, education_id, year, gender
                                     ORDER BY births DESC NULLS LAST, age DESC NULLS LAST,
                                              weight DESC NULLS LAST) AS rn
      FROM birth_fact f
      WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.state_id = f.state_id
                        AND w.education_id = f.education_id AND w.year = f.year
                        AND w.gender = f.gender))
WHERE rn = 1

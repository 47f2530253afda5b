-- Known descriptions delivered with a NULL or different code.
WITH k AS (SELECT rtrim(education_name) AS name, MIN(education_id) AS education_id
           FROM education_dim WHERE education_name IS NOT NULL GROUP BY 1)
SELECT k.education_id, rtrim(s.education_level_code) AS delivered_code, COUNT(*) AS rows
FROM birth_staging s JOIN k ON rtrim(s.mother_education_level) = k.name
WHERE s.education_level_code IS NULL OR rtrim(s.education_level_code) <> k.education_id
GROUP BY 1, 2

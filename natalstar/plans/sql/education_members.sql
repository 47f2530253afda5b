-- The education dimension built from staged rows: each description by its first code.
WITH f AS (SELECT rtrim(mother_education_level) AS name,
           arg_min(rtrim(education_level_code), (received_at, source_file, line_no))
               FILTER (WHERE education_level_code IS NOT NULL) AS code,
           COUNT(*) AS rows
    FROM birth_staging WHERE mother_education_level IS NOT NULL GROUP BY 1)
SELECT code AS education_id, name AS education_name FROM f WHERE code IS NOT NULL

-- Each distinct staged line with state and education replaced by member keys.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM birth_staging),
     fs AS (SELECT rtrim(state) AS name,
           arg_min(rtrim(state_abbreviation), (received_at, source_file, line_no))
               FILTER (WHERE state_abbreviation IS NOT NULL) AS code,
           COUNT(*) AS rows
    FROM birth_staging WHERE state IS NOT NULL GROUP BY 1),
     fe AS (SELECT rtrim(mother_education_level) AS name,
           arg_min(rtrim(education_level_code), (received_at, source_file, line_no))
               FILTER (WHERE education_level_code IS NOT NULL) AS code,
           COUNT(*) AS rows
    FROM birth_staging WHERE mother_education_level IS NOT NULL GROUP BY 1),
     ks AS (SELECT fs.name, COALESCE(d.key, fs.code) AS key FROM fs LEFT JOIN
              (SELECT rtrim(state_name) AS name, MIN(state_id) AS key FROM state_dim
               WHERE state_name IS NOT NULL GROUP BY 1) d USING (name)),
     ke AS (SELECT fe.name, COALESCE(d.key, fe.code) AS key FROM fe LEFT JOIN
              (SELECT rtrim(education_name) AS name, MIN(education_id) AS key FROM education_dim
               WHERE education_name IS NOT NULL GROUP BY 1) d USING (name))
SELECT l.source_file, l.line_no, ks.key AS state, l.state_abbreviation, l.year, l.gender,
       ke.key AS mother_education_level, l.education_level_code, l.births, l.mother_average_age,
       l.average_birth_weight
FROM lines l
LEFT JOIN ks ON ks.name = rtrim(l.state)
LEFT JOIN ke ON ke.name = rtrim(l.mother_education_level)

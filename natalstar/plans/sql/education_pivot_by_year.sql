-- Births per year with one column per stored education level.
SELECT year,
       CAST(COALESCE(SUM(CASE WHEN education_id = '-9' THEN births END), 0) AS BIGINT) AS edu_m9,
       CAST(COALESCE(SUM(CASE WHEN education_id = '1' THEN births END), 0) AS BIGINT) AS edu_1,
       CAST(COALESCE(SUM(CASE WHEN education_id = '2' THEN births END), 0) AS BIGINT) AS edu_2,
       CAST(COALESCE(SUM(CASE WHEN education_id = '3' THEN births END), 0) AS BIGINT) AS edu_3,
       CAST(COALESCE(SUM(CASE WHEN education_id = '4' THEN births END), 0) AS BIGINT) AS edu_4,
       CAST(COALESCE(SUM(CASE WHEN education_id = '5' THEN births END), 0) AS BIGINT) AS edu_5,
       CAST(COALESCE(SUM(CASE WHEN education_id = '6' THEN births END), 0) AS BIGINT) AS edu_6,
       CAST(COALESCE(SUM(CASE WHEN education_id = '7' THEN births END), 0) AS BIGINT) AS edu_7,
       CAST(COALESCE(SUM(CASE WHEN education_id = '8' THEN births END), 0) AS BIGINT) AS edu_8,
       CAST(SUM(births) AS BIGINT) AS total
FROM birth_fact GROUP BY year

-- Stored facts whose keys hold, with the names of their members.
WITH facts AS (
    SELECT DISTINCT * FROM birth_fact
), single AS (
    SELECT * FROM facts
    QUALIFY count(*) OVER (PARTITION BY state_id, education_id, year, gender) = 1
)
SELECT state_id, rtrim(state_name, ' ') AS state_name, year, is_leap, education_id,
       rtrim(education_name, ' ') AS education_name, gender, births, age, weight
FROM single JOIN state_dim USING (state_id) JOIN year_dim USING (year) JOIN education_dim USING (education_id)
WHERE gender IS NOT NULL

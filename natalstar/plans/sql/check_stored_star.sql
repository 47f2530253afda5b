-- Rules on grains, keys and members that the stored star breaks.
WITH faults AS (
    SELECT 'state_id missing' AS rule, year, NULL AS state_id, NULL AS education_id, NULL AS gender FROM birth_fact WHERE state_id IS NULL
    UNION ALL SELECT 'education_id missing', year, NULL, NULL, NULL FROM birth_fact WHERE education_id IS NULL
    UNION ALL SELECT 'gender missing', year, NULL, NULL, NULL FROM birth_fact WHERE gender IS NULL
    UNION ALL SELECT 'year missing', year, NULL, NULL, NULL FROM birth_fact WHERE year IS NULL
    UNION ALL SELECT 'state_id too long', year, state_id, NULL, NULL FROM birth_fact WHERE length(rtrim(state_id, ' ')) > 10
    UNION ALL SELECT 'education_id too long', year, NULL, education_id, NULL FROM birth_fact WHERE length(rtrim(education_id, ' ')) > 10
    UNION ALL SELECT 'gender too long', year, NULL, NULL, gender FROM birth_fact WHERE length(rtrim(gender, ' ')) > 1
    UNION ALL SELECT 'state_id without member', year, state_id, NULL, NULL FROM birth_fact f
        WHERE state_id IS NOT NULL AND NOT EXISTS (FROM state_dim d WHERE d.state_id = f.state_id)
    UNION ALL SELECT 'education_id without member', year, NULL, education_id, NULL FROM birth_fact f
        WHERE education_id IS NOT NULL AND NOT EXISTS (FROM education_dim d WHERE d.education_id = f.education_id)
    UNION ALL SELECT 'year without member', year, NULL, NULL, NULL FROM birth_fact f
        WHERE year IS NOT NULL AND NOT EXISTS (FROM year_dim d WHERE d.year = f.year)
    UNION ALL SELECT 'state_id of member missing', NULL, NULL, NULL, NULL FROM state_dim WHERE state_id IS NULL
    UNION ALL SELECT 'education_id of member missing', NULL, NULL, NULL, NULL FROM education_dim WHERE education_id IS NULL
    UNION ALL SELECT 'year of member missing', NULL, NULL, NULL, NULL FROM year_dim WHERE year IS NULL
)
SELECT rule, year, state_id, education_id, gender, count(*) AS rows FROM faults GROUP BY ALL
UNION ALL
SELECT 'grain repeated', year, state_id, education_id, gender, count(*) FROM birth_fact
GROUP BY year, state_id, education_id, gender HAVING count(*) > 1
UNION ALL
SELECT 'state_id of several members', NULL, state_id, NULL, NULL, count(*) FROM state_dim
WHERE state_id IS NOT NULL GROUP BY state_id HAVING count(*) > 1
UNION ALL
SELECT 'education_id of several members', NULL, NULL, education_id, NULL, count(*) FROM education_dim
WHERE education_id IS NOT NULL GROUP BY education_id HAVING count(*) > 1
UNION ALL
SELECT 'year of several members', year, NULL, NULL, NULL, count(*) FROM year_dim
WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1
UNION ALL
SELECT 'state_id with a name too long', NULL, state_id, NULL, NULL, count(*) FROM state_dim
GROUP BY state_id HAVING bool_or(length(rtrim(state_name, ' ')) > 30)
UNION ALL
SELECT 'education_id with a name too long', NULL, NULL, education_id, NULL, count(*) FROM education_dim
GROUP BY education_id HAVING bool_or(length(rtrim(education_name, ' ')) > 100)

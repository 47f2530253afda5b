-- Staged area names the stored dimension lacks, with their proposed keys.
WITH f AS (SELECT rtrim(state) AS name,
           arg_min(rtrim(state_abbreviation), (received_at, source_file, line_no))
               FILTER (WHERE state_abbreviation IS NOT NULL) AS code,
           COUNT(*) AS rows
    FROM birth_staging WHERE state IS NOT NULL GROUP BY 1)
SELECT name AS state_name, code AS proposed_id, rows,
       COALESCE(code IN (SELECT state_id FROM state_dim), false) AS key_in_use
FROM f
WHERE name NOT IN (SELECT rtrim(state_name) FROM state_dim WHERE state_name IS NOT NULL)

-- The state dimension built from staged rows: each name keyed by its first code.
WITH f AS (SELECT rtrim(state) AS name,
           arg_min(rtrim(state_abbreviation), (received_at, source_file, line_no))
               FILTER (WHERE state_abbreviation IS NOT NULL) AS code,
           COUNT(*) AS rows
    FROM birth_staging WHERE state IS NOT NULL GROUP BY 1)
SELECT code AS state_id, name AS state_name FROM f WHERE code IS NOT NULL

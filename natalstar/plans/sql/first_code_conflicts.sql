-- Area names delivered with several codes and which one wins by arrival.
WITH r AS (SELECT rtrim(state) AS state_name, rtrim(state_abbreviation) AS code, received_at,
                  source_file, line_no
           FROM birth_staging WHERE state IS NOT NULL AND state_abbreviation IS NOT NULL),
     p AS (SELECT state_name, code, COUNT(*) AS rows, MIN(received_at) AS first_seen,
                  MIN((received_at, source_file, line_no)) AS first
           FROM r GROUP BY 1, 2),
     w AS (SELECT *, COUNT(*) OVER (PARTITION BY state_name) AS codes,
                  MIN(first) OVER (PARTITION BY state_name) AS earliest FROM p)
SELECT state_name, code, rows, first_seen, first = earliest AS winner
FROM w WHERE codes >= 2

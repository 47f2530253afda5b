-- One alert per staged area name the stored dimension lacks: its earliest row.
SELECT rtrim(state) AS state_name,
       first(source_file ORDER BY received_at, source_file, line_no) AS first_file,
       MIN(received_at) AS first_received,
       first(rtrim(state_abbreviation) ORDER BY received_at, source_file, line_no) AS code
FROM birth_staging
WHERE state IS NOT NULL
  AND rtrim(state) NOT IN (SELECT rtrim(state_name) FROM state_dim WHERE state_name IS NOT NULL)
GROUP BY 1

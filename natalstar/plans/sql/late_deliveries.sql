-- Files received more than a year after the end of their latest data year.
WITH f AS (SELECT source_file, MAX(year) AS max_year, MAX(received_at) AS received_at,
                  CAST(COUNT(DISTINCT line_no) AS INTEGER) AS rows
           FROM birth_staging GROUP BY 1 HAVING MAX(year) IS NOT NULL),
     l AS (SELECT *, CAST(floor((epoch(received_at) - epoch(make_timestamptz(max_year + 1, 1, 1, 0, 0, 0, 'UTC'))) / 86400) AS INTEGER) AS lateness_days FROM f)
SELECT source_file, max_year, received_at, lateness_days, rows FROM l WHERE lateness_days > 365

-- First and last stored year and the end of a report over 2147483647 years.
SELECT MIN(year) AS first_year, MAX(year) AS last_year,
       CAST(LEAST(CAST(MIN(year) AS BIGINT) + 2147483647 - 1, MAX(year)) AS INTEGER) AS range_end
FROM year_dim

-- Births of each data year as known at the end of every calendar year since its first delivery.
WITH c AS (SELECT rtrim(state) AS s, year, gender, rtrim(mother_education_level) AS e,
           received_at, source_file, line_no, births, year(received_at) AS y
    FROM birth_staging
    WHERE state IS NOT NULL AND year IS NOT NULL AND gender IS NOT NULL
      AND mother_education_level IS NOT NULL
), calendar AS (
    SELECT year, unnest(range(min(y), (SELECT max(year(received_at)) FROM birth_staging) + 1)) AS known_year
    FROM c GROUP BY year
), known AS (
    SELECT c.year, k.known_year, s, gender, e,
           arg_max({'b': births}, {'r': received_at, 'f': source_file, 'l': line_no}).b AS births
    FROM calendar k JOIN c ON c.year = k.year AND c.y <= k.known_year
    GROUP BY ALL
), totals AS (
    SELECT year, known_year, count(*) AS cells, CAST(sum(births) AS BIGINT) AS births FROM known GROUP BY ALL
)
SELECT year, CAST(known_year AS INTEGER) AS known_year, cells, births,
       births - lag(births) OVER (PARTITION BY year ORDER BY known_year) AS change
FROM totals

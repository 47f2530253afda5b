-- How often each area's facts lack births, age or weight.
SELECT state_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE births IS NULL) AS null_births,
       COUNT(*) FILTER (WHERE age IS NULL) AS null_age,
       COUNT(*) FILTER (WHERE weight IS NULL) AS null_weight,
       COUNT(*) FILTER (WHERE births IS NULL OR age IS NULL OR weight IS NULL) / COUNT(*)
           AS null_share
FROM birth_fact GROUP BY 1

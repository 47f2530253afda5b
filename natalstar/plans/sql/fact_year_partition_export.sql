-- Fact rows per year partition.
SELECT year, COUNT(*) AS rows FROM birth_fact GROUP BY 1

-- One row per delivered (source_file, line_no).
SELECT DISTINCT ON (source_file, line_no) * FROM birth_staging

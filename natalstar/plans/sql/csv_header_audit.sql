-- Inbox files whose first line is not exactly the expected header.
WITH first AS (
    SELECT source_file, line,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
    FROM registry_lines WHERE line_no = 1),
     marked AS (
    SELECT source_file, line, starts_with(t, chr(65279)) AS bom,
           CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS h
    FROM first),
     judged AS (
    SELECT source_file, line,
           CASE WHEN h = 'state,state_abbreviation,year,gender,mother_education_level,education_level_code,births,mother_average_age,average_birth_weight'
                     AND NOT bom THEN 'ok'
                WHEN h = 'state,state_abbreviation,year,gender,mother_education_level,education_level_code,births,mother_average_age,average_birth_weight'
                     THEN 'bom'
                WHEN lower(h) = 'state,state_abbreviation,year,gender,mother_education_level,education_level_code,births,mother_average_age,average_birth_weight'
                     THEN 'case'
                ELSE 'missing' END AS status
    FROM marked)
SELECT source_file, status, line AS first_line FROM judged WHERE status <> 'ok'

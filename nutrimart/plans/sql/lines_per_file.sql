-- Per text file: lines, empty and blank lines, characters, last line number.
SELECT source_file, count(*) AS n_lines, count(CASE WHEN v = '' THEN 1 END) AS n_empty,
  count(CASE WHEN v <> '' AND regexp_full_match(v, '\s+') THEN 1 END) AS n_blank, CAST(sum(length(v)) AS BIGINT) AS n_chars, max(line_no) AS max_line_no
FROM (SELECT source_file, line_no, regexp_replace(value, '\r$', '') AS v FROM ingredient_lines) GROUP BY source_file

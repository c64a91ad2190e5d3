-- Lines of the text files with one trailing carriage return removed.
SELECT source_file, line_no, regexp_replace(value, '\r$', '') AS value FROM ingredient_lines

-- Tokens of each line split at single spaces, empty tokens kept, with 0-based positions.
SELECT line_id, CAST(generate_subscripts(string_split(regexp_replace(value, '\r$', ''), ' '), 1) - 1 AS INTEGER) AS position, unnest(string_split(regexp_replace(value, '\r$', ''), ' ')) AS word FROM ingredient_lines

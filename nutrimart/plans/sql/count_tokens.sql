-- Occurrences of each distinct plain token.
SELECT word, count(*) AS count FROM (SELECT lang, unnest(string_split(regexp_replace(value, '\r$', ''), ' ')) AS word FROM ingredient_lines) GROUP BY word

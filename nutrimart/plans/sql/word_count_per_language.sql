-- Occurrences of each plain token per language.
SELECT lang, word, count(*) AS count FROM (SELECT lang, unnest(string_split(regexp_replace(value, '\r$', ''), ' ')) AS word FROM ingredient_lines) GROUP BY lang, word

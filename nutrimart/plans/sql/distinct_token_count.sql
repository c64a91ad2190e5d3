-- Lines, tokens, distinct tokens and empty tokens under the plain rules.
SELECT (SELECT count(*) FROM ingredient_lines) AS n_lines, count(*) AS n_tokens, count(DISTINCT word) AS n_distinct, count(CASE WHEN word = '' THEN 1 END) AS n_empty_tokens FROM (SELECT lang, unnest(string_split(regexp_replace(value, '\r$', ''), ' ')) AS word FROM ingredient_lines)

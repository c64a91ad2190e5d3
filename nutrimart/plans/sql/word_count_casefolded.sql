-- Case-folded words (NFC, lower case, split on white space, empties dropped): count and lines holding them.
SELECT word, count(*) AS count, count(DISTINCT line_id) AS n_lines FROM (SELECT line_id, unnest(string_split_regex(lower(nfc_normalize(value)), '\s+')) AS word FROM ingredient_lines) WHERE word <> '' GROUP BY word

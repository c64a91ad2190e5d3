-- The twenty most frequent case-folded words, ties by the word.
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM (
  SELECT word, count(*) AS count FROM (SELECT unnest(string_split_regex(lower(nfc_normalize(value)), '\s+')) AS word FROM ingredient_lines) WHERE word <> '' GROUP BY word
) ORDER BY count DESC, word LIMIT 20

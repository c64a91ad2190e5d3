-- Per export file and header column: parsed lines, present parsed values, coverage.
WITH lines AS (
  SELECT feed_file, line_no, regexp_replace(line, '\r$', '') AS text FROM product_feed
),
split AS (
  SELECT feed_file, line_no, text,
         list_transform(regexp_extract_all(text, '(?:^|\t)("(?:[^"]|"")*"|[^\t]*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                       THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM lines
),
headers AS (SELECT feed_file, fields AS header FROM split WHERE line_no = 1),
data AS (
  SELECT s.feed_file, s.line_no, h.header, s.fields, len(s.fields) = len(h.header) AS fields_ok
  FROM split s JOIN headers h USING (feed_file)
  WHERE s.line_no > 1 AND s.text <> ''
),
pairs AS (
  SELECT feed_file, unnest(header) AS column_name, unnest(fields) AS value FROM data WHERE fields_ok
),
typed AS (
  SELECT feed_file, column_name,
         CASE WHEN column_name IN ('created_t', 'last_updated_t', 'last_image_t', 'nova_group') THEN (CASE WHEN regexp_full_match((CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END), '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END) AS BIGINT) WHEN regexp_full_match((CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END) AS DOUBLE) AS BIGINT) END) IS NOT NULL
              WHEN column_name IN ('completeness', 'energy-kcal_100g', 'energy_100g', 'fat_100g', 'saturated-fat_100g', 'carbohydrates_100g', 'sugars_100g', 'proteins_100g', 'salt_100g', 'sodium_100g', 'fiber_100g') THEN (CASE WHEN regexp_full_match((CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END) AS DOUBLE) WHEN (CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) IS NOT NULL
              ELSE (CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END) IS NOT NULL END AS present
  FROM pairs
),
names AS (SELECT feed_file, unnest(header) AS column_name FROM headers),
agg AS (
  SELECT n.feed_file, n.column_name, count(t.present) AS n_lines, count(CASE WHEN t.present THEN 1 END) AS n_present
  FROM names n LEFT JOIN typed t ON t.feed_file = n.feed_file AND t.column_name = n.column_name
  GROUP BY n.feed_file, n.column_name
)
SELECT feed_file, column_name, n_lines, n_present, CASE WHEN n_lines > 0 THEN n_present / n_lines END AS coverage FROM agg

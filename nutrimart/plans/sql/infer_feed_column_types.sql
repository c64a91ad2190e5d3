-- Type of each export column inferred from all its non-missing values.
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
names AS (SELECT DISTINCT unnest(header) AS column_name FROM headers),
vals AS (SELECT column_name, (CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END) AS v FROM pairs),
agg AS (
  SELECT n.column_name,
         count(v.v) AS n_values,
         count(CASE WHEN v.v IS NOT NULL AND NOT regexp_full_match(v.v, '[+-]?[0-9]+') THEN 1 END) AS nonint,
         count(CASE WHEN v.v IS NOT NULL AND NOT regexp_full_match(v.v, '[+-]?[0-9]+') AND NOT regexp_full_match(v.v, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND v.v NOT IN ('inf', 'Infinity', 'INF') THEN 1 END) AS n_invalid
  FROM names n LEFT JOIN vals v USING (column_name) GROUP BY n.column_name
)
SELECT column_name, CASE WHEN n_values = 0 OR n_invalid > 0 THEN 'string' WHEN nonint > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
       n_values, n_invalid
FROM agg

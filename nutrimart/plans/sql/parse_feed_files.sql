-- One typed row per export data line with the right field count.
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
)
SELECT feed_file, line_no,
  (CASE WHEN (CASE WHEN list_position(header, 'code') > 0 THEN fields[list_position(header, 'code')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'code') > 0 THEN fields[list_position(header, 'code')] END) END) AS code,
  (CASE WHEN (CASE WHEN list_position(header, 'product_name') > 0 THEN fields[list_position(header, 'product_name')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'product_name') > 0 THEN fields[list_position(header, 'product_name')] END) END) AS product_name,
  (CASE WHEN (CASE WHEN list_position(header, 'creator') > 0 THEN fields[list_position(header, 'creator')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'creator') > 0 THEN fields[list_position(header, 'creator')] END) END) AS creator,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'created_t') > 0 THEN fields[list_position(header, 'created_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'created_t') > 0 THEN fields[list_position(header, 'created_t')] END) END), '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'created_t') > 0 THEN fields[list_position(header, 'created_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'created_t') > 0 THEN fields[list_position(header, 'created_t')] END) END) AS BIGINT) WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'created_t') > 0 THEN fields[list_position(header, 'created_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'created_t') > 0 THEN fields[list_position(header, 'created_t')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'created_t') > 0 THEN fields[list_position(header, 'created_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'created_t') > 0 THEN fields[list_position(header, 'created_t')] END) END) AS DOUBLE) AS BIGINT) END) AS created_t,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'last_updated_t') > 0 THEN fields[list_position(header, 'last_updated_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'last_updated_t') > 0 THEN fields[list_position(header, 'last_updated_t')] END) END), '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'last_updated_t') > 0 THEN fields[list_position(header, 'last_updated_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'last_updated_t') > 0 THEN fields[list_position(header, 'last_updated_t')] END) END) AS BIGINT) WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'last_updated_t') > 0 THEN fields[list_position(header, 'last_updated_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'last_updated_t') > 0 THEN fields[list_position(header, 'last_updated_t')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'last_updated_t') > 0 THEN fields[list_position(header, 'last_updated_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'last_updated_t') > 0 THEN fields[list_position(header, 'last_updated_t')] END) END) AS DOUBLE) AS BIGINT) END) AS last_updated_t,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'last_image_t') > 0 THEN fields[list_position(header, 'last_image_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'last_image_t') > 0 THEN fields[list_position(header, 'last_image_t')] END) END), '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'last_image_t') > 0 THEN fields[list_position(header, 'last_image_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'last_image_t') > 0 THEN fields[list_position(header, 'last_image_t')] END) END) AS BIGINT) WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'last_image_t') > 0 THEN fields[list_position(header, 'last_image_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'last_image_t') > 0 THEN fields[list_position(header, 'last_image_t')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'last_image_t') > 0 THEN fields[list_position(header, 'last_image_t')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'last_image_t') > 0 THEN fields[list_position(header, 'last_image_t')] END) END) AS DOUBLE) AS BIGINT) END) AS last_image_t,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'nova_group') > 0 THEN fields[list_position(header, 'nova_group')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'nova_group') > 0 THEN fields[list_position(header, 'nova_group')] END) END), '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'nova_group') > 0 THEN fields[list_position(header, 'nova_group')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'nova_group') > 0 THEN fields[list_position(header, 'nova_group')] END) END) AS BIGINT) WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'nova_group') > 0 THEN fields[list_position(header, 'nova_group')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'nova_group') > 0 THEN fields[list_position(header, 'nova_group')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'nova_group') > 0 THEN fields[list_position(header, 'nova_group')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'nova_group') > 0 THEN fields[list_position(header, 'nova_group')] END) END) AS DOUBLE) AS BIGINT) END) AS nova_group,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'completeness') > 0 THEN fields[list_position(header, 'completeness')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'completeness') > 0 THEN fields[list_position(header, 'completeness')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'completeness') > 0 THEN fields[list_position(header, 'completeness')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'completeness') > 0 THEN fields[list_position(header, 'completeness')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'completeness') > 0 THEN fields[list_position(header, 'completeness')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'completeness') > 0 THEN fields[list_position(header, 'completeness')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS completeness,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'energy-kcal_100g') > 0 THEN fields[list_position(header, 'energy-kcal_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'energy-kcal_100g') > 0 THEN fields[list_position(header, 'energy-kcal_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'energy-kcal_100g') > 0 THEN fields[list_position(header, 'energy-kcal_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'energy-kcal_100g') > 0 THEN fields[list_position(header, 'energy-kcal_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'energy-kcal_100g') > 0 THEN fields[list_position(header, 'energy-kcal_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'energy-kcal_100g') > 0 THEN fields[list_position(header, 'energy-kcal_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS energy_kcal_100g,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'energy_100g') > 0 THEN fields[list_position(header, 'energy_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'energy_100g') > 0 THEN fields[list_position(header, 'energy_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'energy_100g') > 0 THEN fields[list_position(header, 'energy_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'energy_100g') > 0 THEN fields[list_position(header, 'energy_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'energy_100g') > 0 THEN fields[list_position(header, 'energy_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'energy_100g') > 0 THEN fields[list_position(header, 'energy_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS energy_100g,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'fat_100g') > 0 THEN fields[list_position(header, 'fat_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'fat_100g') > 0 THEN fields[list_position(header, 'fat_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'fat_100g') > 0 THEN fields[list_position(header, 'fat_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'fat_100g') > 0 THEN fields[list_position(header, 'fat_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'fat_100g') > 0 THEN fields[list_position(header, 'fat_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'fat_100g') > 0 THEN fields[list_position(header, 'fat_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS fat_100g,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'saturated-fat_100g') > 0 THEN fields[list_position(header, 'saturated-fat_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'saturated-fat_100g') > 0 THEN fields[list_position(header, 'saturated-fat_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'saturated-fat_100g') > 0 THEN fields[list_position(header, 'saturated-fat_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'saturated-fat_100g') > 0 THEN fields[list_position(header, 'saturated-fat_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'saturated-fat_100g') > 0 THEN fields[list_position(header, 'saturated-fat_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'saturated-fat_100g') > 0 THEN fields[list_position(header, 'saturated-fat_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS saturated_fat_100g,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'carbohydrates_100g') > 0 THEN fields[list_position(header, 'carbohydrates_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'carbohydrates_100g') > 0 THEN fields[list_position(header, 'carbohydrates_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'carbohydrates_100g') > 0 THEN fields[list_position(header, 'carbohydrates_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'carbohydrates_100g') > 0 THEN fields[list_position(header, 'carbohydrates_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'carbohydrates_100g') > 0 THEN fields[list_position(header, 'carbohydrates_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'carbohydrates_100g') > 0 THEN fields[list_position(header, 'carbohydrates_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS carbohydrates_100g,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'sugars_100g') > 0 THEN fields[list_position(header, 'sugars_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'sugars_100g') > 0 THEN fields[list_position(header, 'sugars_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'sugars_100g') > 0 THEN fields[list_position(header, 'sugars_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'sugars_100g') > 0 THEN fields[list_position(header, 'sugars_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'sugars_100g') > 0 THEN fields[list_position(header, 'sugars_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'sugars_100g') > 0 THEN fields[list_position(header, 'sugars_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS sugars_100g,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'proteins_100g') > 0 THEN fields[list_position(header, 'proteins_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'proteins_100g') > 0 THEN fields[list_position(header, 'proteins_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'proteins_100g') > 0 THEN fields[list_position(header, 'proteins_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'proteins_100g') > 0 THEN fields[list_position(header, 'proteins_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'proteins_100g') > 0 THEN fields[list_position(header, 'proteins_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'proteins_100g') > 0 THEN fields[list_position(header, 'proteins_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS proteins_100g,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'salt_100g') > 0 THEN fields[list_position(header, 'salt_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'salt_100g') > 0 THEN fields[list_position(header, 'salt_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'salt_100g') > 0 THEN fields[list_position(header, 'salt_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'salt_100g') > 0 THEN fields[list_position(header, 'salt_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'salt_100g') > 0 THEN fields[list_position(header, 'salt_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'salt_100g') > 0 THEN fields[list_position(header, 'salt_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS salt_100g,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'sodium_100g') > 0 THEN fields[list_position(header, 'sodium_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'sodium_100g') > 0 THEN fields[list_position(header, 'sodium_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'sodium_100g') > 0 THEN fields[list_position(header, 'sodium_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'sodium_100g') > 0 THEN fields[list_position(header, 'sodium_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'sodium_100g') > 0 THEN fields[list_position(header, 'sodium_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'sodium_100g') > 0 THEN fields[list_position(header, 'sodium_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS sodium_100g,
  (CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'fiber_100g') > 0 THEN fields[list_position(header, 'fiber_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'fiber_100g') > 0 THEN fields[list_position(header, 'fiber_100g')] END) END), '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN CAST((CASE WHEN (CASE WHEN list_position(header, 'fiber_100g') > 0 THEN fields[list_position(header, 'fiber_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'fiber_100g') > 0 THEN fields[list_position(header, 'fiber_100g')] END) END) AS DOUBLE) WHEN (CASE WHEN (CASE WHEN list_position(header, 'fiber_100g') > 0 THEN fields[list_position(header, 'fiber_100g')] END) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE (CASE WHEN list_position(header, 'fiber_100g') > 0 THEN fields[list_position(header, 'fiber_100g')] END) END) IN ('inf', 'Infinity', 'INF') THEN CAST('inf' AS DOUBLE) END) AS fiber_100g
FROM data WHERE fields_ok

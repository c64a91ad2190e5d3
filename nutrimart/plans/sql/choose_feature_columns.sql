-- Clustering features: covered, floating-like, minus the two time columns; profile of every column of products: rows, present values (NULL and floating NaN missing), coverage.
WITH counts AS (
  SELECT count(*) AS n_rows,
    count(CASE WHEN (code IS NOT NULL) THEN 1 END) AS p0,
    count(CASE WHEN (creator IS NOT NULL) THEN 1 END) AS p1,
    count(CASE WHEN (created_t IS NOT NULL) THEN 1 END) AS p2,
    count(CASE WHEN (last_modified_t IS NOT NULL) THEN 1 END) AS p3,
    count(CASE WHEN (last_updated_t IS NOT NULL) THEN 1 END) AS p4,
    count(CASE WHEN (last_image_t IS NOT NULL) THEN 1 END) AS p5,
    count(CASE WHEN (product_name IS NOT NULL) THEN 1 END) AS p6,
    count(CASE WHEN (brands IS NOT NULL) THEN 1 END) AS p7,
    count(CASE WHEN (quantity IS NOT NULL) THEN 1 END) AS p8,
    count(CASE WHEN (categories_tags IS NOT NULL) THEN 1 END) AS p9,
    count(CASE WHEN (countries_tags IS NOT NULL) THEN 1 END) AS p10,
    count(CASE WHEN (nutriscore_grade IS NOT NULL) THEN 1 END) AS p11,
    count(CASE WHEN (nova_group IS NOT NULL) THEN 1 END) AS p12,
    count(CASE WHEN (additives_n IS NOT NULL) THEN 1 END) AS p13,
    count(CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) THEN 1 END) AS p14,
    count(CASE WHEN (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) THEN 1 END) AS p15,
    count(CASE WHEN (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) THEN 1 END) AS p16,
    count(CASE WHEN (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) THEN 1 END) AS p17,
    count(CASE WHEN (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) THEN 1 END) AS p18,
    count(CASE WHEN (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) THEN 1 END) AS p19,
    count(CASE WHEN (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) THEN 1 END) AS p20,
    count(CASE WHEN (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) THEN 1 END) AS p21,
    count(CASE WHEN (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) THEN 1 END) AS p22,
    count(CASE WHEN (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) THEN 1 END) AS p23,
    count(CASE WHEN (fiber_100g IS NOT NULL AND NOT isnan(fiber_100g)) THEN 1 END) AS p24,
    count(CASE WHEN (serving_quantity IS NOT NULL AND NOT isnan(serving_quantity)) THEN 1 END) AS p25,
    count(CASE WHEN (trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g)) THEN 1 END) AS p26,
    count(CASE WHEN (cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g)) THEN 1 END) AS p27,
    count(CASE WHEN (calcium_100g IS NOT NULL AND NOT isnan(calcium_100g)) THEN 1 END) AS p28,
    count(CASE WHEN (vitamin_c_100g IS NOT NULL AND NOT isnan(vitamin_c_100g)) THEN 1 END) AS p29,
    count(CASE WHEN (iron_100g IS NOT NULL AND NOT isnan(iron_100g)) THEN 1 END) AS p30,
    count(CASE WHEN (alcohol_100g IS NOT NULL AND NOT isnan(alcohol_100g)) THEN 1 END) AS p31,
    count(CASE WHEN (cocoa_100g IS NOT NULL AND NOT isnan(cocoa_100g)) THEN 1 END) AS p32
  FROM products
), long AS (
  SELECT 0 AS ordinal, 'code' AS column_name, 'string' AS dtype, n_rows, p0 AS n_present FROM counts
  UNION ALL SELECT 1 AS ordinal, 'creator' AS column_name, 'string' AS dtype, n_rows, p1 AS n_present FROM counts
  UNION ALL SELECT 2 AS ordinal, 'created_t' AS column_name, 'bigint' AS dtype, n_rows, p2 AS n_present FROM counts
  UNION ALL SELECT 3 AS ordinal, 'last_modified_t' AS column_name, 'bigint' AS dtype, n_rows, p3 AS n_present FROM counts
  UNION ALL SELECT 4 AS ordinal, 'last_updated_t' AS column_name, 'bigint' AS dtype, n_rows, p4 AS n_present FROM counts
  UNION ALL SELECT 5 AS ordinal, 'last_image_t' AS column_name, 'bigint' AS dtype, n_rows, p5 AS n_present FROM counts
  UNION ALL SELECT 6 AS ordinal, 'product_name' AS column_name, 'string' AS dtype, n_rows, p6 AS n_present FROM counts
  UNION ALL SELECT 7 AS ordinal, 'brands' AS column_name, 'string' AS dtype, n_rows, p7 AS n_present FROM counts
  UNION ALL SELECT 8 AS ordinal, 'quantity' AS column_name, 'string' AS dtype, n_rows, p8 AS n_present FROM counts
  UNION ALL SELECT 9 AS ordinal, 'categories_tags' AS column_name, 'string' AS dtype, n_rows, p9 AS n_present FROM counts
  UNION ALL SELECT 10 AS ordinal, 'countries_tags' AS column_name, 'string' AS dtype, n_rows, p10 AS n_present FROM counts
  UNION ALL SELECT 11 AS ordinal, 'nutriscore_grade' AS column_name, 'string' AS dtype, n_rows, p11 AS n_present FROM counts
  UNION ALL SELECT 12 AS ordinal, 'nova_group' AS column_name, 'int' AS dtype, n_rows, p12 AS n_present FROM counts
  UNION ALL SELECT 13 AS ordinal, 'additives_n' AS column_name, 'int' AS dtype, n_rows, p13 AS n_present FROM counts
  UNION ALL SELECT 14 AS ordinal, 'completeness' AS column_name, 'double' AS dtype, n_rows, p14 AS n_present FROM counts
  UNION ALL SELECT 15 AS ordinal, 'energy_kcal_100g' AS column_name, 'double' AS dtype, n_rows, p15 AS n_present FROM counts
  UNION ALL SELECT 16 AS ordinal, 'energy_100g' AS column_name, 'double' AS dtype, n_rows, p16 AS n_present FROM counts
  UNION ALL SELECT 17 AS ordinal, 'fat_100g' AS column_name, 'double' AS dtype, n_rows, p17 AS n_present FROM counts
  UNION ALL SELECT 18 AS ordinal, 'saturated_fat_100g' AS column_name, 'double' AS dtype, n_rows, p18 AS n_present FROM counts
  UNION ALL SELECT 19 AS ordinal, 'carbohydrates_100g' AS column_name, 'double' AS dtype, n_rows, p19 AS n_present FROM counts
  UNION ALL SELECT 20 AS ordinal, 'sugars_100g' AS column_name, 'double' AS dtype, n_rows, p20 AS n_present FROM counts
  UNION ALL SELECT 21 AS ordinal, 'proteins_100g' AS column_name, 'double' AS dtype, n_rows, p21 AS n_present FROM counts
  UNION ALL SELECT 22 AS ordinal, 'salt_100g' AS column_name, 'double' AS dtype, n_rows, p22 AS n_present FROM counts
  UNION ALL SELECT 23 AS ordinal, 'sodium_100g' AS column_name, 'double' AS dtype, n_rows, p23 AS n_present FROM counts
  UNION ALL SELECT 24 AS ordinal, 'fiber_100g' AS column_name, 'double' AS dtype, n_rows, p24 AS n_present FROM counts
  UNION ALL SELECT 25 AS ordinal, 'serving_quantity' AS column_name, 'double' AS dtype, n_rows, p25 AS n_present FROM counts
  UNION ALL SELECT 26 AS ordinal, 'trans_fat_100g' AS column_name, 'double' AS dtype, n_rows, p26 AS n_present FROM counts
  UNION ALL SELECT 27 AS ordinal, 'cholesterol_100g' AS column_name, 'double' AS dtype, n_rows, p27 AS n_present FROM counts
  UNION ALL SELECT 28 AS ordinal, 'calcium_100g' AS column_name, 'double' AS dtype, n_rows, p28 AS n_present FROM counts
  UNION ALL SELECT 29 AS ordinal, 'vitamin_c_100g' AS column_name, 'double' AS dtype, n_rows, p29 AS n_present FROM counts
  UNION ALL SELECT 30 AS ordinal, 'iron_100g' AS column_name, 'double' AS dtype, n_rows, p30 AS n_present FROM counts
  UNION ALL SELECT 31 AS ordinal, 'alcohol_100g' AS column_name, 'double' AS dtype, n_rows, p31 AS n_present FROM counts
  UNION ALL SELECT 32 AS ordinal, 'cocoa_100g' AS column_name, 'double' AS dtype, n_rows, p32 AS n_present FROM counts
)
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, n_present / n_rows AS coverage FROM long WHERE n_present / n_rows > 0.5 AND (dtype IN ('float', 'double') OR (dtype IN ('int', 'bigint') AND n_present < n_rows)) AND column_name NOT IN ('last_updated_t', 'last_image_t')

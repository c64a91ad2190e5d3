-- Sample standard deviation of each feature over food_facts with NULL filled by 0.
WITH s AS (SELECT coalesce(stddev_samp(CAST(coalesce(completeness, 0) AS DOUBLE)), 0.0) AS s0, coalesce(stddev_samp(CAST(coalesce(energy_kcal_100g, 0) AS DOUBLE)), 0.0) AS s1, coalesce(stddev_samp(CAST(coalesce(energy_100g, 0) AS DOUBLE)), 0.0) AS s2, coalesce(stddev_samp(CAST(coalesce(fat_100g, 0) AS DOUBLE)), 0.0) AS s3, coalesce(stddev_samp(CAST(coalesce(saturated_fat_100g, 0) AS DOUBLE)), 0.0) AS s4, coalesce(stddev_samp(CAST(coalesce(carbohydrates_100g, 0) AS DOUBLE)), 0.0) AS s5, coalesce(stddev_samp(CAST(coalesce(sugars_100g, 0) AS DOUBLE)), 0.0) AS s6, coalesce(stddev_samp(CAST(coalesce(proteins_100g, 0) AS DOUBLE)), 0.0) AS s7, coalesce(stddev_samp(CAST(coalesce(salt_100g, 0) AS DOUBLE)), 0.0) AS s8, coalesce(stddev_samp(CAST(coalesce(sodium_100g, 0) AS DOUBLE)), 0.0) AS s9 FROM food_facts)
SELECT 0 AS slot, 'completeness' AS column_name, s0 AS stddev FROM s
UNION ALL
SELECT 1 AS slot, 'energy_kcal_100g' AS column_name, s1 AS stddev FROM s
UNION ALL
SELECT 2 AS slot, 'energy_100g' AS column_name, s2 AS stddev FROM s
UNION ALL
SELECT 3 AS slot, 'fat_100g' AS column_name, s3 AS stddev FROM s
UNION ALL
SELECT 4 AS slot, 'saturated_fat_100g' AS column_name, s4 AS stddev FROM s
UNION ALL
SELECT 5 AS slot, 'carbohydrates_100g' AS column_name, s5 AS stddev FROM s
UNION ALL
SELECT 6 AS slot, 'sugars_100g' AS column_name, s6 AS stddev FROM s
UNION ALL
SELECT 7 AS slot, 'proteins_100g' AS column_name, s7 AS stddev FROM s
UNION ALL
SELECT 8 AS slot, 'salt_100g' AS column_name, s8 AS stddev FROM s
UNION ALL
SELECT 9 AS slot, 'sodium_100g' AS column_name, s9 AS stddev FROM s

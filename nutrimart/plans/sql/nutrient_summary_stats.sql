-- Per feature: present and infinite counts, min, max, mean and sample stddev of finite values.
SELECT 'completeness' AS column_name, count(CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) THEN 1 END) AS n_present, count(CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) AND isinf(completeness) THEN 1 END) AS n_infinite, min(CASE WHEN completeness IS NOT NULL AND NOT isnan(completeness) AND NOT isinf(completeness) THEN completeness END) AS min, max(CASE WHEN completeness IS NOT NULL AND NOT isnan(completeness) AND NOT isinf(completeness) THEN completeness END) AS max, avg(CASE WHEN completeness IS NOT NULL AND NOT isnan(completeness) AND NOT isinf(completeness) THEN completeness END) AS mean, stddev_samp(CASE WHEN completeness IS NOT NULL AND NOT isnan(completeness) AND NOT isinf(completeness) THEN completeness END) AS stddev FROM products
UNION ALL
SELECT 'energy_kcal_100g' AS column_name, count(CASE WHEN (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) THEN 1 END) AS n_present, count(CASE WHEN (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) AND isinf(energy_kcal_100g) THEN 1 END) AS n_infinite, min(CASE WHEN energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND NOT isinf(energy_kcal_100g) THEN energy_kcal_100g END) AS min, max(CASE WHEN energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND NOT isinf(energy_kcal_100g) THEN energy_kcal_100g END) AS max, avg(CASE WHEN energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND NOT isinf(energy_kcal_100g) THEN energy_kcal_100g END) AS mean, stddev_samp(CASE WHEN energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND NOT isinf(energy_kcal_100g) THEN energy_kcal_100g END) AS stddev FROM products
UNION ALL
SELECT 'energy_100g' AS column_name, count(CASE WHEN (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) THEN 1 END) AS n_present, count(CASE WHEN (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) AND isinf(energy_100g) THEN 1 END) AS n_infinite, min(CASE WHEN energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND NOT isinf(energy_100g) THEN energy_100g END) AS min, max(CASE WHEN energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND NOT isinf(energy_100g) THEN energy_100g END) AS max, avg(CASE WHEN energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND NOT isinf(energy_100g) THEN energy_100g END) AS mean, stddev_samp(CASE WHEN energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND NOT isinf(energy_100g) THEN energy_100g END) AS stddev FROM products
UNION ALL
SELECT 'fat_100g' AS column_name, count(CASE WHEN (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) THEN 1 END) AS n_present, count(CASE WHEN (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) AND isinf(fat_100g) THEN 1 END) AS n_infinite, min(CASE WHEN fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND NOT isinf(fat_100g) THEN fat_100g END) AS min, max(CASE WHEN fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND NOT isinf(fat_100g) THEN fat_100g END) AS max, avg(CASE WHEN fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND NOT isinf(fat_100g) THEN fat_100g END) AS mean, stddev_samp(CASE WHEN fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND NOT isinf(fat_100g) THEN fat_100g END) AS stddev FROM products
UNION ALL
SELECT 'saturated_fat_100g' AS column_name, count(CASE WHEN (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) THEN 1 END) AS n_present, count(CASE WHEN (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) AND isinf(saturated_fat_100g) THEN 1 END) AS n_infinite, min(CASE WHEN saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND NOT isinf(saturated_fat_100g) THEN saturated_fat_100g END) AS min, max(CASE WHEN saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND NOT isinf(saturated_fat_100g) THEN saturated_fat_100g END) AS max, avg(CASE WHEN saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND NOT isinf(saturated_fat_100g) THEN saturated_fat_100g END) AS mean, stddev_samp(CASE WHEN saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND NOT isinf(saturated_fat_100g) THEN saturated_fat_100g END) AS stddev FROM products
UNION ALL
SELECT 'carbohydrates_100g' AS column_name, count(CASE WHEN (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) THEN 1 END) AS n_present, count(CASE WHEN (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) AND isinf(carbohydrates_100g) THEN 1 END) AS n_infinite, min(CASE WHEN carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND NOT isinf(carbohydrates_100g) THEN carbohydrates_100g END) AS min, max(CASE WHEN carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND NOT isinf(carbohydrates_100g) THEN carbohydrates_100g END) AS max, avg(CASE WHEN carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND NOT isinf(carbohydrates_100g) THEN carbohydrates_100g END) AS mean, stddev_samp(CASE WHEN carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND NOT isinf(carbohydrates_100g) THEN carbohydrates_100g END) AS stddev FROM products
UNION ALL
SELECT 'sugars_100g' AS column_name, count(CASE WHEN (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) THEN 1 END) AS n_present, count(CASE WHEN (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) AND isinf(sugars_100g) THEN 1 END) AS n_infinite, min(CASE WHEN sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND NOT isinf(sugars_100g) THEN sugars_100g END) AS min, max(CASE WHEN sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND NOT isinf(sugars_100g) THEN sugars_100g END) AS max, avg(CASE WHEN sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND NOT isinf(sugars_100g) THEN sugars_100g END) AS mean, stddev_samp(CASE WHEN sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND NOT isinf(sugars_100g) THEN sugars_100g END) AS stddev FROM products
UNION ALL
SELECT 'proteins_100g' AS column_name, count(CASE WHEN (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) THEN 1 END) AS n_present, count(CASE WHEN (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) AND isinf(proteins_100g) THEN 1 END) AS n_infinite, min(CASE WHEN proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND NOT isinf(proteins_100g) THEN proteins_100g END) AS min, max(CASE WHEN proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND NOT isinf(proteins_100g) THEN proteins_100g END) AS max, avg(CASE WHEN proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND NOT isinf(proteins_100g) THEN proteins_100g END) AS mean, stddev_samp(CASE WHEN proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND NOT isinf(proteins_100g) THEN proteins_100g END) AS stddev FROM products
UNION ALL
SELECT 'salt_100g' AS column_name, count(CASE WHEN (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) THEN 1 END) AS n_present, count(CASE WHEN (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) AND isinf(salt_100g) THEN 1 END) AS n_infinite, min(CASE WHEN salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND NOT isinf(salt_100g) THEN salt_100g END) AS min, max(CASE WHEN salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND NOT isinf(salt_100g) THEN salt_100g END) AS max, avg(CASE WHEN salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND NOT isinf(salt_100g) THEN salt_100g END) AS mean, stddev_samp(CASE WHEN salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND NOT isinf(salt_100g) THEN salt_100g END) AS stddev FROM products
UNION ALL
SELECT 'sodium_100g' AS column_name, count(CASE WHEN (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) THEN 1 END) AS n_present, count(CASE WHEN (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) AND isinf(sodium_100g) THEN 1 END) AS n_infinite, min(CASE WHEN sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND NOT isinf(sodium_100g) THEN sodium_100g END) AS min, max(CASE WHEN sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND NOT isinf(sodium_100g) THEN sodium_100g END) AS max, avg(CASE WHEN sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND NOT isinf(sodium_100g) THEN sodium_100g END) AS mean, stddev_samp(CASE WHEN sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND NOT isinf(sodium_100g) THEN sodium_100g END) AS stddev FROM products

-- Rows counted by which of the ten features are missing.
SELECT CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) THEN '1' ELSE '0' END || CASE WHEN (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) THEN '1' ELSE '0' END || CASE WHEN (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) THEN '1' ELSE '0' END || CASE WHEN (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) THEN '1' ELSE '0' END || CASE WHEN (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) THEN '1' ELSE '0' END || CASE WHEN (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) THEN '1' ELSE '0' END || CASE WHEN (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) THEN '1' ELSE '0' END || CASE WHEN (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) THEN '1' ELSE '0' END || CASE WHEN (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) THEN '1' ELSE '0' END || CASE WHEN (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) THEN '1' ELSE '0' END AS pattern, CAST(CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) THEN 0 ELSE 1 END + CASE WHEN (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) THEN 0 ELSE 1 END + CASE WHEN (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) THEN 0 ELSE 1 END + CASE WHEN (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) THEN 0 ELSE 1 END + CASE WHEN (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) THEN 0 ELSE 1 END + CASE WHEN (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) THEN 0 ELSE 1 END + CASE WHEN (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) THEN 0 ELSE 1 END + CASE WHEN (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) THEN 0 ELSE 1 END + CASE WHEN (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) THEN 0 ELSE 1 END + CASE WHEN (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) THEN 0 ELSE 1 END AS INTEGER) AS n_missing, count(*) AS n_rows FROM products GROUP BY 1, 2

-- Values outside their physical bounds per 100 g, one row per row and column.
SELECT code, 'completeness' AS column_name, completeness AS value FROM products WHERE completeness IS NOT NULL AND NOT isnan(completeness) AND (completeness < 0 OR completeness > 1)
UNION ALL
SELECT code, 'energy_kcal_100g' AS column_name, energy_kcal_100g AS value FROM products WHERE energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND (energy_kcal_100g < 0 OR energy_kcal_100g > 900)
UNION ALL
SELECT code, 'energy_100g' AS column_name, energy_100g AS value FROM products WHERE energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND (energy_100g < 0 OR energy_100g > 3800)
UNION ALL
SELECT code, 'fat_100g' AS column_name, fat_100g AS value FROM products WHERE fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND (fat_100g < 0 OR fat_100g > 100)
UNION ALL
SELECT code, 'saturated_fat_100g' AS column_name, saturated_fat_100g AS value FROM products WHERE saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND (saturated_fat_100g < 0 OR saturated_fat_100g > 100)
UNION ALL
SELECT code, 'carbohydrates_100g' AS column_name, carbohydrates_100g AS value FROM products WHERE carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND (carbohydrates_100g < 0 OR carbohydrates_100g > 100)
UNION ALL
SELECT code, 'sugars_100g' AS column_name, sugars_100g AS value FROM products WHERE sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND (sugars_100g < 0 OR sugars_100g > 100)
UNION ALL
SELECT code, 'proteins_100g' AS column_name, proteins_100g AS value FROM products WHERE proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND (proteins_100g < 0 OR proteins_100g > 100)
UNION ALL
SELECT code, 'salt_100g' AS column_name, salt_100g AS value FROM products WHERE salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND (salt_100g < 0 OR salt_100g > 100)
UNION ALL
SELECT code, 'sodium_100g' AS column_name, sodium_100g AS value FROM products WHERE sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND (sodium_100g < 0 OR sodium_100g > 100)

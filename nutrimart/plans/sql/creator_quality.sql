-- Per contributor: rows, and rows that are complete, plausible and unit-consistent.
SELECT creator, count(*) AS n_rows,
  count(CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) AND (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) AND (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) AND (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) AND (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) AND (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) AND (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) AND (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) AND (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) AND (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) THEN 1 END) AS n_complete,
  count(CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) AND (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) AND (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) AND (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) AND (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) AND (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) AND (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) AND (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) AND (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) AND (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) AND NOT isinf(completeness) AND completeness >= 0 AND completeness <= 1 AND NOT isinf(energy_kcal_100g) AND energy_kcal_100g >= 0 AND energy_kcal_100g <= 900 AND NOT isinf(energy_100g) AND energy_100g >= 0 AND energy_100g <= 3800 AND NOT isinf(fat_100g) AND fat_100g >= 0 AND fat_100g <= 100 AND NOT isinf(saturated_fat_100g) AND saturated_fat_100g >= 0 AND saturated_fat_100g <= 100 AND NOT isinf(carbohydrates_100g) AND carbohydrates_100g >= 0 AND carbohydrates_100g <= 100 AND NOT isinf(sugars_100g) AND sugars_100g >= 0 AND sugars_100g <= 100 AND NOT isinf(proteins_100g) AND proteins_100g >= 0 AND proteins_100g <= 100 AND NOT isinf(salt_100g) AND salt_100g >= 0 AND salt_100g <= 100 AND NOT isinf(sodium_100g) AND sodium_100g >= 0 AND sodium_100g <= 100 THEN 1 END) AS n_plausible,
  count(CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) AND (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) AND (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) AND (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) AND (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) AND (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) AND (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) AND (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) AND (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) AND (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) AND NOT isinf(completeness) AND completeness >= 0 AND completeness <= 1 AND NOT isinf(energy_kcal_100g) AND energy_kcal_100g >= 0 AND energy_kcal_100g <= 900 AND NOT isinf(energy_100g) AND energy_100g >= 0 AND energy_100g <= 3800 AND NOT isinf(fat_100g) AND fat_100g >= 0 AND fat_100g <= 100 AND NOT isinf(saturated_fat_100g) AND saturated_fat_100g >= 0 AND saturated_fat_100g <= 100 AND NOT isinf(carbohydrates_100g) AND carbohydrates_100g >= 0 AND carbohydrates_100g <= 100 AND NOT isinf(sugars_100g) AND sugars_100g >= 0 AND sugars_100g <= 100 AND NOT isinf(proteins_100g) AND proteins_100g >= 0 AND proteins_100g <= 100 AND NOT isinf(salt_100g) AND salt_100g >= 0 AND salt_100g <= 100 AND NOT isinf(sodium_100g) AND sodium_100g >= 0 AND sodium_100g <= 100 AND (NOT (energy_kcal_100g > 0 AND energy_100g > 0) OR abs(energy_100g - energy_kcal_100g * 4.184) <= 0.05 * (energy_kcal_100g * 4.184)) AND (NOT (sodium_100g > 0 AND salt_100g > 0) OR abs(salt_100g - sodium_100g * 2.5) <= 0.05 * (sodium_100g * 2.5)) THEN 1 END) AS n_consistent,
  count(CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) AND (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) AND (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) AND (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) AND (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) AND (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) AND (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) AND (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) AND (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) AND (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) AND NOT isinf(completeness) AND completeness >= 0 AND completeness <= 1 AND NOT isinf(energy_kcal_100g) AND energy_kcal_100g >= 0 AND energy_kcal_100g <= 900 AND NOT isinf(energy_100g) AND energy_100g >= 0 AND energy_100g <= 3800 AND NOT isinf(fat_100g) AND fat_100g >= 0 AND fat_100g <= 100 AND NOT isinf(saturated_fat_100g) AND saturated_fat_100g >= 0 AND saturated_fat_100g <= 100 AND NOT isinf(carbohydrates_100g) AND carbohydrates_100g >= 0 AND carbohydrates_100g <= 100 AND NOT isinf(sugars_100g) AND sugars_100g >= 0 AND sugars_100g <= 100 AND NOT isinf(proteins_100g) AND proteins_100g >= 0 AND proteins_100g <= 100 AND NOT isinf(salt_100g) AND salt_100g >= 0 AND salt_100g <= 100 AND NOT isinf(sodium_100g) AND sodium_100g >= 0 AND sodium_100g <= 100 AND (NOT (energy_kcal_100g > 0 AND energy_100g > 0) OR abs(energy_100g - energy_kcal_100g * 4.184) <= 0.05 * (energy_kcal_100g * 4.184)) AND (NOT (sodium_100g > 0 AND salt_100g > 0) OR abs(salt_100g - sodium_100g * 2.5) <= 0.05 * (sodium_100g * 2.5)) THEN 1 END) / count(*) AS quality
FROM products GROUP BY creator

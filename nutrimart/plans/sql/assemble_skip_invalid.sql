-- Code and the ten features as a list of doubles, rows with a gap skipped.
SELECT code, [completeness, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g, proteins_100g, salt_100g, sodium_100g]::DOUBLE[] AS features FROM products WHERE (completeness IS NOT NULL AND NOT isnan(completeness)) AND (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) AND (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) AND (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) AND (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) AND (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) AND (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) AND (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) AND (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) AND (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g))

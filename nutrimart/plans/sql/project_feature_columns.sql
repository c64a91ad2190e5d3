-- The ten features of products in vector order, every row.
SELECT completeness, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g, proteins_100g, salt_100g, sodium_100g FROM products

-- Code and the ten features narrowed to 32-bit floats.
SELECT code, CAST(completeness AS FLOAT) AS completeness, CAST(energy_kcal_100g AS FLOAT) AS energy_kcal_100g, CAST(energy_100g AS FLOAT) AS energy_100g, CAST(fat_100g AS FLOAT) AS fat_100g, CAST(saturated_fat_100g AS FLOAT) AS saturated_fat_100g, CAST(carbohydrates_100g AS FLOAT) AS carbohydrates_100g, CAST(sugars_100g AS FLOAT) AS sugars_100g, CAST(proteins_100g AS FLOAT) AS proteins_100g, CAST(salt_100g AS FLOAT) AS salt_100g, CAST(sodium_100g AS FLOAT) AS sodium_100g FROM products

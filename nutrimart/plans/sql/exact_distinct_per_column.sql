-- Distinct present values of every products column.
SELECT 'code' AS column_name, count(DISTINCT CASE WHEN (code IS NOT NULL) THEN code END) AS n_distinct FROM products
UNION ALL
SELECT 'creator' AS column_name, count(DISTINCT CASE WHEN (creator IS NOT NULL) THEN creator END) AS n_distinct FROM products
UNION ALL
SELECT 'created_t' AS column_name, count(DISTINCT CASE WHEN (created_t IS NOT NULL) THEN created_t END) AS n_distinct FROM products
UNION ALL
SELECT 'last_modified_t' AS column_name, count(DISTINCT CASE WHEN (last_modified_t IS NOT NULL) THEN last_modified_t END) AS n_distinct FROM products
UNION ALL
SELECT 'last_updated_t' AS column_name, count(DISTINCT CASE WHEN (last_updated_t IS NOT NULL) THEN last_updated_t END) AS n_distinct FROM products
UNION ALL
SELECT 'last_image_t' AS column_name, count(DISTINCT CASE WHEN (last_image_t IS NOT NULL) THEN last_image_t END) AS n_distinct FROM products
UNION ALL
SELECT 'product_name' AS column_name, count(DISTINCT CASE WHEN (product_name IS NOT NULL) THEN product_name END) AS n_distinct FROM products
UNION ALL
SELECT 'brands' AS column_name, count(DISTINCT CASE WHEN (brands IS NOT NULL) THEN brands END) AS n_distinct FROM products
UNION ALL
SELECT 'quantity' AS column_name, count(DISTINCT CASE WHEN (quantity IS NOT NULL) THEN quantity END) AS n_distinct FROM products
UNION ALL
SELECT 'categories_tags' AS column_name, count(DISTINCT CASE WHEN (categories_tags IS NOT NULL) THEN categories_tags END) AS n_distinct FROM products
UNION ALL
SELECT 'countries_tags' AS column_name, count(DISTINCT CASE WHEN (countries_tags IS NOT NULL) THEN countries_tags END) AS n_distinct FROM products
UNION ALL
SELECT 'nutriscore_grade' AS column_name, count(DISTINCT CASE WHEN (nutriscore_grade IS NOT NULL) THEN nutriscore_grade END) AS n_distinct FROM products
UNION ALL
SELECT 'nova_group' AS column_name, count(DISTINCT CASE WHEN (nova_group IS NOT NULL) THEN nova_group END) AS n_distinct FROM products
UNION ALL
SELECT 'additives_n' AS column_name, count(DISTINCT CASE WHEN (additives_n IS NOT NULL) THEN additives_n END) AS n_distinct FROM products
UNION ALL
SELECT 'completeness' AS column_name, count(DISTINCT CASE WHEN (completeness IS NOT NULL AND NOT isnan(completeness)) THEN completeness END) AS n_distinct FROM products
UNION ALL
SELECT 'energy_kcal_100g' AS column_name, count(DISTINCT CASE WHEN (energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)) THEN energy_kcal_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'energy_100g' AS column_name, count(DISTINCT CASE WHEN (energy_100g IS NOT NULL AND NOT isnan(energy_100g)) THEN energy_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'fat_100g' AS column_name, count(DISTINCT CASE WHEN (fat_100g IS NOT NULL AND NOT isnan(fat_100g)) THEN fat_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'saturated_fat_100g' AS column_name, count(DISTINCT CASE WHEN (saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)) THEN saturated_fat_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'carbohydrates_100g' AS column_name, count(DISTINCT CASE WHEN (carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)) THEN carbohydrates_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'sugars_100g' AS column_name, count(DISTINCT CASE WHEN (sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)) THEN sugars_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'proteins_100g' AS column_name, count(DISTINCT CASE WHEN (proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)) THEN proteins_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'salt_100g' AS column_name, count(DISTINCT CASE WHEN (salt_100g IS NOT NULL AND NOT isnan(salt_100g)) THEN salt_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'sodium_100g' AS column_name, count(DISTINCT CASE WHEN (sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)) THEN sodium_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'fiber_100g' AS column_name, count(DISTINCT CASE WHEN (fiber_100g IS NOT NULL AND NOT isnan(fiber_100g)) THEN fiber_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'serving_quantity' AS column_name, count(DISTINCT CASE WHEN (serving_quantity IS NOT NULL AND NOT isnan(serving_quantity)) THEN serving_quantity END) AS n_distinct FROM products
UNION ALL
SELECT 'trans_fat_100g' AS column_name, count(DISTINCT CASE WHEN (trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g)) THEN trans_fat_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'cholesterol_100g' AS column_name, count(DISTINCT CASE WHEN (cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g)) THEN cholesterol_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'calcium_100g' AS column_name, count(DISTINCT CASE WHEN (calcium_100g IS NOT NULL AND NOT isnan(calcium_100g)) THEN calcium_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'vitamin_c_100g' AS column_name, count(DISTINCT CASE WHEN (vitamin_c_100g IS NOT NULL AND NOT isnan(vitamin_c_100g)) THEN vitamin_c_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'iron_100g' AS column_name, count(DISTINCT CASE WHEN (iron_100g IS NOT NULL AND NOT isnan(iron_100g)) THEN iron_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'alcohol_100g' AS column_name, count(DISTINCT CASE WHEN (alcohol_100g IS NOT NULL AND NOT isnan(alcohol_100g)) THEN alcohol_100g END) AS n_distinct FROM products
UNION ALL
SELECT 'cocoa_100g' AS column_name, count(DISTINCT CASE WHEN (cocoa_100g IS NOT NULL AND NOT isnan(cocoa_100g)) THEN cocoa_100g END) AS n_distinct FROM products

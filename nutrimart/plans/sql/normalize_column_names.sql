-- products with hyphens in column names replaced by underscores (none carry one).
SELECT "code" AS "code", "creator" AS "creator", "created_t" AS "created_t", "last_modified_t" AS "last_modified_t", "last_updated_t" AS "last_updated_t", "last_image_t" AS "last_image_t", "product_name" AS "product_name", "brands" AS "brands", "quantity" AS "quantity", "categories_tags" AS "categories_tags", "countries_tags" AS "countries_tags", "nutriscore_grade" AS "nutriscore_grade", "nova_group" AS "nova_group", "additives_n" AS "additives_n", "completeness" AS "completeness", "energy_kcal_100g" AS "energy_kcal_100g", "energy_100g" AS "energy_100g", "fat_100g" AS "fat_100g", "saturated_fat_100g" AS "saturated_fat_100g", "carbohydrates_100g" AS "carbohydrates_100g", "sugars_100g" AS "sugars_100g", "proteins_100g" AS "proteins_100g", "salt_100g" AS "salt_100g", "sodium_100g" AS "sodium_100g", "fiber_100g" AS "fiber_100g", "serving_quantity" AS "serving_quantity", "trans_fat_100g" AS "trans_fat_100g", "cholesterol_100g" AS "cholesterol_100g", "calcium_100g" AS "calcium_100g", "vitamin_c_100g" AS "vitamin_c_100g", "iron_100g" AS "iron_100g", "alcohol_100g" AS "alcohol_100g", "cocoa_100g" AS "cocoa_100g" FROM products

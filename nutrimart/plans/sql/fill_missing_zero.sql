-- Every numeric column of products with NULL and NaN replaced by zero.
SELECT code,
  creator,
  coalesce(created_t, 0) AS created_t,
  coalesce(last_modified_t, 0) AS last_modified_t,
  coalesce(last_updated_t, 0) AS last_updated_t,
  coalesce(last_image_t, 0) AS last_image_t,
  product_name,
  brands,
  quantity,
  categories_tags,
  countries_tags,
  nutriscore_grade,
  coalesce(nova_group, 0) AS nova_group,
  coalesce(additives_n, 0) AS additives_n,
  CASE WHEN completeness IS NULL OR isnan(completeness) THEN 0.0 ELSE completeness END AS completeness,
  CASE WHEN energy_kcal_100g IS NULL OR isnan(energy_kcal_100g) THEN 0.0 ELSE energy_kcal_100g END AS energy_kcal_100g,
  CASE WHEN energy_100g IS NULL OR isnan(energy_100g) THEN 0.0 ELSE energy_100g END AS energy_100g,
  CASE WHEN fat_100g IS NULL OR isnan(fat_100g) THEN 0.0 ELSE fat_100g END AS fat_100g,
  CASE WHEN saturated_fat_100g IS NULL OR isnan(saturated_fat_100g) THEN 0.0 ELSE saturated_fat_100g END AS saturated_fat_100g,
  CASE WHEN carbohydrates_100g IS NULL OR isnan(carbohydrates_100g) THEN 0.0 ELSE carbohydrates_100g END AS carbohydrates_100g,
  CASE WHEN sugars_100g IS NULL OR isnan(sugars_100g) THEN 0.0 ELSE sugars_100g END AS sugars_100g,
  CASE WHEN proteins_100g IS NULL OR isnan(proteins_100g) THEN 0.0 ELSE proteins_100g END AS proteins_100g,
  CASE WHEN salt_100g IS NULL OR isnan(salt_100g) THEN 0.0 ELSE salt_100g END AS salt_100g,
  CASE WHEN sodium_100g IS NULL OR isnan(sodium_100g) THEN 0.0 ELSE sodium_100g END AS sodium_100g,
  CASE WHEN fiber_100g IS NULL OR isnan(fiber_100g) THEN 0.0 ELSE fiber_100g END AS fiber_100g,
  CASE WHEN serving_quantity IS NULL OR isnan(serving_quantity) THEN 0.0 ELSE serving_quantity END AS serving_quantity,
  CASE WHEN trans_fat_100g IS NULL OR isnan(trans_fat_100g) THEN 0.0 ELSE trans_fat_100g END AS trans_fat_100g,
  CASE WHEN cholesterol_100g IS NULL OR isnan(cholesterol_100g) THEN 0.0 ELSE cholesterol_100g END AS cholesterol_100g,
  CASE WHEN calcium_100g IS NULL OR isnan(calcium_100g) THEN 0.0 ELSE calcium_100g END AS calcium_100g,
  CASE WHEN vitamin_c_100g IS NULL OR isnan(vitamin_c_100g) THEN 0.0 ELSE vitamin_c_100g END AS vitamin_c_100g,
  CASE WHEN iron_100g IS NULL OR isnan(iron_100g) THEN 0.0 ELSE iron_100g END AS iron_100g,
  CASE WHEN alcohol_100g IS NULL OR isnan(alcohol_100g) THEN 0.0 ELSE alcohol_100g END AS alcohol_100g,
  CASE WHEN cocoa_100g IS NULL OR isnan(cocoa_100g) THEN 0.0 ELSE cocoa_100g END AS cocoa_100g
FROM products

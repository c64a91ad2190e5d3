SELECT
  code,
  CASE WHEN completeness IS NOT NULL AND NOT isnan(completeness) THEN completeness ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(completeness) FILTER (WHERE isfinite(completeness)) OVER category END,
    avg(completeness) FILTER (WHERE isfinite(completeness)) OVER (), 0) END AS completeness,
  CASE WHEN energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) THEN energy_kcal_100g ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(energy_kcal_100g) FILTER (WHERE isfinite(energy_kcal_100g)) OVER category END,
    avg(energy_kcal_100g) FILTER (WHERE isfinite(energy_kcal_100g)) OVER (), 0) END AS energy_kcal_100g,
  CASE WHEN energy_100g IS NOT NULL AND NOT isnan(energy_100g) THEN energy_100g ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(energy_100g) FILTER (WHERE isfinite(energy_100g)) OVER category END,
    avg(energy_100g) FILTER (WHERE isfinite(energy_100g)) OVER (), 0) END AS energy_100g,
  CASE WHEN fat_100g IS NOT NULL AND NOT isnan(fat_100g) THEN fat_100g ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(fat_100g) FILTER (WHERE isfinite(fat_100g)) OVER category END,
    avg(fat_100g) FILTER (WHERE isfinite(fat_100g)) OVER (), 0) END AS fat_100g,
  CASE WHEN saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) THEN saturated_fat_100g ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(saturated_fat_100g) FILTER (WHERE isfinite(saturated_fat_100g)) OVER category END,
    avg(saturated_fat_100g) FILTER (WHERE isfinite(saturated_fat_100g)) OVER (), 0) END AS saturated_fat_100g,
  CASE WHEN carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) THEN carbohydrates_100g ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(carbohydrates_100g) FILTER (WHERE isfinite(carbohydrates_100g)) OVER category END,
    avg(carbohydrates_100g) FILTER (WHERE isfinite(carbohydrates_100g)) OVER (), 0) END AS carbohydrates_100g,
  CASE WHEN sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) THEN sugars_100g ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(sugars_100g) FILTER (WHERE isfinite(sugars_100g)) OVER category END,
    avg(sugars_100g) FILTER (WHERE isfinite(sugars_100g)) OVER (), 0) END AS sugars_100g,
  CASE WHEN proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) THEN proteins_100g ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(proteins_100g) FILTER (WHERE isfinite(proteins_100g)) OVER category END,
    avg(proteins_100g) FILTER (WHERE isfinite(proteins_100g)) OVER (), 0) END AS proteins_100g,
  CASE WHEN salt_100g IS NOT NULL AND NOT isnan(salt_100g) THEN salt_100g ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(salt_100g) FILTER (WHERE isfinite(salt_100g)) OVER category END,
    avg(salt_100g) FILTER (WHERE isfinite(salt_100g)) OVER (), 0) END AS salt_100g,
  CASE WHEN sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) THEN sodium_100g ELSE coalesce(
    CASE WHEN categories_tags IS NOT NULL THEN avg(sodium_100g) FILTER (WHERE isfinite(sodium_100g)) OVER category END,
    avg(sodium_100g) FILTER (WHERE isfinite(sodium_100g)) OVER (), 0) END AS sodium_100g,
  (completeness IS NULL OR isnan(completeness))::INT
    + (energy_kcal_100g IS NULL OR isnan(energy_kcal_100g))::INT
    + (energy_100g IS NULL OR isnan(energy_100g))::INT
    + (fat_100g IS NULL OR isnan(fat_100g))::INT
    + (saturated_fat_100g IS NULL OR isnan(saturated_fat_100g))::INT
    + (carbohydrates_100g IS NULL OR isnan(carbohydrates_100g))::INT
    + (sugars_100g IS NULL OR isnan(sugars_100g))::INT
    + (proteins_100g IS NULL OR isnan(proteins_100g))::INT
    + (salt_100g IS NULL OR isnan(salt_100g))::INT
    + (sodium_100g IS NULL OR isnan(sodium_100g))::INT AS n_filled
FROM products
WINDOW category AS (PARTITION BY categories_tags)

-- Pearson correlation of every ordered pair of features over food_facts rows without NULL.
WITH r AS (SELECT * FROM food_facts WHERE completeness IS NOT NULL AND energy_kcal_100g IS NOT NULL AND energy_100g IS NOT NULL AND fat_100g IS NOT NULL AND saturated_fat_100g IS NOT NULL AND carbohydrates_100g IS NOT NULL AND sugars_100g IS NOT NULL AND proteins_100g IS NOT NULL AND salt_100g IS NOT NULL AND sodium_100g IS NOT NULL)
SELECT 'completeness' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(completeness) > 0 THEN 1.0 END AS correlation FROM r
UNION ALL
SELECT 'completeness' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN corr(CAST(completeness AS DOUBLE), CAST(energy_kcal_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'completeness' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(energy_100g) > 0 THEN corr(CAST(completeness AS DOUBLE), CAST(energy_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'completeness' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(fat_100g) > 0 THEN corr(CAST(completeness AS DOUBLE), CAST(fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'completeness' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN corr(CAST(completeness AS DOUBLE), CAST(saturated_fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'completeness' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN corr(CAST(completeness AS DOUBLE), CAST(carbohydrates_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'completeness' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(sugars_100g) > 0 THEN corr(CAST(completeness AS DOUBLE), CAST(sugars_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'completeness' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(proteins_100g) > 0 THEN corr(CAST(completeness AS DOUBLE), CAST(proteins_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'completeness' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(salt_100g) > 0 THEN corr(CAST(completeness AS DOUBLE), CAST(salt_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'completeness' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(completeness) > 0 AND stddev_samp(sodium_100g) > 0 THEN corr(CAST(completeness AS DOUBLE), CAST(sodium_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(completeness) > 0 THEN corr(CAST(energy_kcal_100g AS DOUBLE), CAST(completeness AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN 1.0 END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(energy_100g) > 0 THEN corr(CAST(energy_kcal_100g AS DOUBLE), CAST(energy_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(fat_100g) > 0 THEN corr(CAST(energy_kcal_100g AS DOUBLE), CAST(fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN corr(CAST(energy_kcal_100g AS DOUBLE), CAST(saturated_fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN corr(CAST(energy_kcal_100g AS DOUBLE), CAST(carbohydrates_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(sugars_100g) > 0 THEN corr(CAST(energy_kcal_100g AS DOUBLE), CAST(sugars_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(proteins_100g) > 0 THEN corr(CAST(energy_kcal_100g AS DOUBLE), CAST(proteins_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(salt_100g) > 0 THEN corr(CAST(energy_kcal_100g AS DOUBLE), CAST(salt_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_kcal_100g' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_kcal_100g) > 0 AND stddev_samp(sodium_100g) > 0 THEN corr(CAST(energy_kcal_100g AS DOUBLE), CAST(sodium_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(completeness) > 0 THEN corr(CAST(energy_100g AS DOUBLE), CAST(completeness AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN corr(CAST(energy_100g AS DOUBLE), CAST(energy_kcal_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(energy_100g) > 0 THEN 1.0 END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(fat_100g) > 0 THEN corr(CAST(energy_100g AS DOUBLE), CAST(fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN corr(CAST(energy_100g AS DOUBLE), CAST(saturated_fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN corr(CAST(energy_100g AS DOUBLE), CAST(carbohydrates_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(sugars_100g) > 0 THEN corr(CAST(energy_100g AS DOUBLE), CAST(sugars_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(proteins_100g) > 0 THEN corr(CAST(energy_100g AS DOUBLE), CAST(proteins_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(salt_100g) > 0 THEN corr(CAST(energy_100g AS DOUBLE), CAST(salt_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'energy_100g' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(energy_100g) > 0 AND stddev_samp(sodium_100g) > 0 THEN corr(CAST(energy_100g AS DOUBLE), CAST(sodium_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(completeness) > 0 THEN corr(CAST(fat_100g AS DOUBLE), CAST(completeness AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN corr(CAST(fat_100g AS DOUBLE), CAST(energy_kcal_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(energy_100g) > 0 THEN corr(CAST(fat_100g AS DOUBLE), CAST(energy_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(fat_100g) > 0 THEN 1.0 END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN corr(CAST(fat_100g AS DOUBLE), CAST(saturated_fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN corr(CAST(fat_100g AS DOUBLE), CAST(carbohydrates_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(sugars_100g) > 0 THEN corr(CAST(fat_100g AS DOUBLE), CAST(sugars_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(proteins_100g) > 0 THEN corr(CAST(fat_100g AS DOUBLE), CAST(proteins_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(salt_100g) > 0 THEN corr(CAST(fat_100g AS DOUBLE), CAST(salt_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'fat_100g' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(fat_100g) > 0 AND stddev_samp(sodium_100g) > 0 THEN corr(CAST(fat_100g AS DOUBLE), CAST(sodium_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(completeness) > 0 THEN corr(CAST(saturated_fat_100g AS DOUBLE), CAST(completeness AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN corr(CAST(saturated_fat_100g AS DOUBLE), CAST(energy_kcal_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(energy_100g) > 0 THEN corr(CAST(saturated_fat_100g AS DOUBLE), CAST(energy_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(fat_100g) > 0 THEN corr(CAST(saturated_fat_100g AS DOUBLE), CAST(fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN 1.0 END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN corr(CAST(saturated_fat_100g AS DOUBLE), CAST(carbohydrates_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(sugars_100g) > 0 THEN corr(CAST(saturated_fat_100g AS DOUBLE), CAST(sugars_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(proteins_100g) > 0 THEN corr(CAST(saturated_fat_100g AS DOUBLE), CAST(proteins_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(salt_100g) > 0 THEN corr(CAST(saturated_fat_100g AS DOUBLE), CAST(salt_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'saturated_fat_100g' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(saturated_fat_100g) > 0 AND stddev_samp(sodium_100g) > 0 THEN corr(CAST(saturated_fat_100g AS DOUBLE), CAST(sodium_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(completeness) > 0 THEN corr(CAST(carbohydrates_100g AS DOUBLE), CAST(completeness AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN corr(CAST(carbohydrates_100g AS DOUBLE), CAST(energy_kcal_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(energy_100g) > 0 THEN corr(CAST(carbohydrates_100g AS DOUBLE), CAST(energy_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(fat_100g) > 0 THEN corr(CAST(carbohydrates_100g AS DOUBLE), CAST(fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN corr(CAST(carbohydrates_100g AS DOUBLE), CAST(saturated_fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN 1.0 END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(sugars_100g) > 0 THEN corr(CAST(carbohydrates_100g AS DOUBLE), CAST(sugars_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(proteins_100g) > 0 THEN corr(CAST(carbohydrates_100g AS DOUBLE), CAST(proteins_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(salt_100g) > 0 THEN corr(CAST(carbohydrates_100g AS DOUBLE), CAST(salt_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'carbohydrates_100g' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(carbohydrates_100g) > 0 AND stddev_samp(sodium_100g) > 0 THEN corr(CAST(carbohydrates_100g AS DOUBLE), CAST(sodium_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(completeness) > 0 THEN corr(CAST(sugars_100g AS DOUBLE), CAST(completeness AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN corr(CAST(sugars_100g AS DOUBLE), CAST(energy_kcal_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(energy_100g) > 0 THEN corr(CAST(sugars_100g AS DOUBLE), CAST(energy_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(fat_100g) > 0 THEN corr(CAST(sugars_100g AS DOUBLE), CAST(fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN corr(CAST(sugars_100g AS DOUBLE), CAST(saturated_fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN corr(CAST(sugars_100g AS DOUBLE), CAST(carbohydrates_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(sugars_100g) > 0 THEN 1.0 END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(proteins_100g) > 0 THEN corr(CAST(sugars_100g AS DOUBLE), CAST(proteins_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(salt_100g) > 0 THEN corr(CAST(sugars_100g AS DOUBLE), CAST(salt_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sugars_100g' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sugars_100g) > 0 AND stddev_samp(sodium_100g) > 0 THEN corr(CAST(sugars_100g AS DOUBLE), CAST(sodium_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(completeness) > 0 THEN corr(CAST(proteins_100g AS DOUBLE), CAST(completeness AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN corr(CAST(proteins_100g AS DOUBLE), CAST(energy_kcal_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(energy_100g) > 0 THEN corr(CAST(proteins_100g AS DOUBLE), CAST(energy_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(fat_100g) > 0 THEN corr(CAST(proteins_100g AS DOUBLE), CAST(fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN corr(CAST(proteins_100g AS DOUBLE), CAST(saturated_fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN corr(CAST(proteins_100g AS DOUBLE), CAST(carbohydrates_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(sugars_100g) > 0 THEN corr(CAST(proteins_100g AS DOUBLE), CAST(sugars_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(proteins_100g) > 0 THEN 1.0 END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(salt_100g) > 0 THEN corr(CAST(proteins_100g AS DOUBLE), CAST(salt_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'proteins_100g' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(proteins_100g) > 0 AND stddev_samp(sodium_100g) > 0 THEN corr(CAST(proteins_100g AS DOUBLE), CAST(sodium_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(completeness) > 0 THEN corr(CAST(salt_100g AS DOUBLE), CAST(completeness AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN corr(CAST(salt_100g AS DOUBLE), CAST(energy_kcal_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(energy_100g) > 0 THEN corr(CAST(salt_100g AS DOUBLE), CAST(energy_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(fat_100g) > 0 THEN corr(CAST(salt_100g AS DOUBLE), CAST(fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN corr(CAST(salt_100g AS DOUBLE), CAST(saturated_fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN corr(CAST(salt_100g AS DOUBLE), CAST(carbohydrates_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(sugars_100g) > 0 THEN corr(CAST(salt_100g AS DOUBLE), CAST(sugars_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(proteins_100g) > 0 THEN corr(CAST(salt_100g AS DOUBLE), CAST(proteins_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(salt_100g) > 0 THEN 1.0 END AS correlation FROM r
UNION ALL
SELECT 'salt_100g' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(salt_100g) > 0 AND stddev_samp(sodium_100g) > 0 THEN corr(CAST(salt_100g AS DOUBLE), CAST(sodium_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'completeness' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(completeness) > 0 THEN corr(CAST(sodium_100g AS DOUBLE), CAST(completeness AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'energy_kcal_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(energy_kcal_100g) > 0 THEN corr(CAST(sodium_100g AS DOUBLE), CAST(energy_kcal_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'energy_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(energy_100g) > 0 THEN corr(CAST(sodium_100g AS DOUBLE), CAST(energy_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(fat_100g) > 0 THEN corr(CAST(sodium_100g AS DOUBLE), CAST(fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'saturated_fat_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(saturated_fat_100g) > 0 THEN corr(CAST(sodium_100g AS DOUBLE), CAST(saturated_fat_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'carbohydrates_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(carbohydrates_100g) > 0 THEN corr(CAST(sodium_100g AS DOUBLE), CAST(carbohydrates_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'sugars_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(sugars_100g) > 0 THEN corr(CAST(sodium_100g AS DOUBLE), CAST(sugars_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'proteins_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(proteins_100g) > 0 THEN corr(CAST(sodium_100g AS DOUBLE), CAST(proteins_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'salt_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(salt_100g) > 0 THEN corr(CAST(sodium_100g AS DOUBLE), CAST(salt_100g AS DOUBLE)) END AS correlation FROM r
UNION ALL
SELECT 'sodium_100g' AS col_a, 'sodium_100g' AS col_b, count(*) AS n_rows, CASE WHEN stddev_samp(sodium_100g) > 0 AND stddev_samp(sodium_100g) > 0 THEN 1.0 END AS correlation FROM r

-- Complete arrival rows divided by each feature's sample standard deviation over them.
WITH rows AS (SELECT * FROM feature_arrivals WHERE completeness IS NOT NULL AND energy_kcal_100g IS NOT NULL AND energy_100g IS NOT NULL AND fat_100g IS NOT NULL AND saturated_fat_100g IS NOT NULL AND carbohydrates_100g IS NOT NULL AND sugars_100g IS NOT NULL AND proteins_100g IS NOT NULL AND salt_100g IS NOT NULL AND sodium_100g IS NOT NULL),
s AS (SELECT coalesce(stddev_samp(CAST(completeness AS DOUBLE)), 0.0) AS s0, coalesce(stddev_samp(CAST(energy_kcal_100g AS DOUBLE)), 0.0) AS s1, coalesce(stddev_samp(CAST(energy_100g AS DOUBLE)), 0.0) AS s2, coalesce(stddev_samp(CAST(fat_100g AS DOUBLE)), 0.0) AS s3, coalesce(stddev_samp(CAST(saturated_fat_100g AS DOUBLE)), 0.0) AS s4, coalesce(stddev_samp(CAST(carbohydrates_100g AS DOUBLE)), 0.0) AS s5, coalesce(stddev_samp(CAST(sugars_100g AS DOUBLE)), 0.0) AS s6, coalesce(stddev_samp(CAST(proteins_100g AS DOUBLE)), 0.0) AS s7, coalesce(stddev_samp(CAST(salt_100g AS DOUBLE)), 0.0) AS s8, coalesce(stddev_samp(CAST(sodium_100g AS DOUBLE)), 0.0) AS s9 FROM rows)
SELECT a.arrival_id, a.file_name, [CASE WHEN s.s0 = 0 THEN 0.0 ELSE CAST(a.completeness AS DOUBLE) / s.s0 END, CASE WHEN s.s1 = 0 THEN 0.0 ELSE CAST(a.energy_kcal_100g AS DOUBLE) / s.s1 END, CASE WHEN s.s2 = 0 THEN 0.0 ELSE CAST(a.energy_100g AS DOUBLE) / s.s2 END, CASE WHEN s.s3 = 0 THEN 0.0 ELSE CAST(a.fat_100g AS DOUBLE) / s.s3 END, CASE WHEN s.s4 = 0 THEN 0.0 ELSE CAST(a.saturated_fat_100g AS DOUBLE) / s.s4 END, CASE WHEN s.s5 = 0 THEN 0.0 ELSE CAST(a.carbohydrates_100g AS DOUBLE) / s.s5 END, CASE WHEN s.s6 = 0 THEN 0.0 ELSE CAST(a.sugars_100g AS DOUBLE) / s.s6 END, CASE WHEN s.s7 = 0 THEN 0.0 ELSE CAST(a.proteins_100g AS DOUBLE) / s.s7 END, CASE WHEN s.s8 = 0 THEN 0.0 ELSE CAST(a.salt_100g AS DOUBLE) / s.s8 END, CASE WHEN s.s9 = 0 THEN 0.0 ELSE CAST(a.sodium_100g AS DOUBLE) / s.s9 END] AS scaled_features FROM rows a, s

-- Every arrival row, NULL features as 0, divided by the fact table's (filled) standard deviations.
WITH s AS (SELECT coalesce(stddev_samp(CAST(coalesce(completeness, 0) AS DOUBLE)), 0.0) AS s0, coalesce(stddev_samp(CAST(coalesce(energy_kcal_100g, 0) AS DOUBLE)), 0.0) AS s1, coalesce(stddev_samp(CAST(coalesce(energy_100g, 0) AS DOUBLE)), 0.0) AS s2, coalesce(stddev_samp(CAST(coalesce(fat_100g, 0) AS DOUBLE)), 0.0) AS s3, coalesce(stddev_samp(CAST(coalesce(saturated_fat_100g, 0) AS DOUBLE)), 0.0) AS s4, coalesce(stddev_samp(CAST(coalesce(carbohydrates_100g, 0) AS DOUBLE)), 0.0) AS s5, coalesce(stddev_samp(CAST(coalesce(sugars_100g, 0) AS DOUBLE)), 0.0) AS s6, coalesce(stddev_samp(CAST(coalesce(proteins_100g, 0) AS DOUBLE)), 0.0) AS s7, coalesce(stddev_samp(CAST(coalesce(salt_100g, 0) AS DOUBLE)), 0.0) AS s8, coalesce(stddev_samp(CAST(coalesce(sodium_100g, 0) AS DOUBLE)), 0.0) AS s9 FROM food_facts)
SELECT a.arrival_id, a.file_name, [CASE WHEN s.s0 = 0 THEN 0.0 ELSE CAST(coalesce(a.completeness, 0) AS DOUBLE) / s.s0 END, CASE WHEN s.s1 = 0 THEN 0.0 ELSE CAST(coalesce(a.energy_kcal_100g, 0) AS DOUBLE) / s.s1 END, CASE WHEN s.s2 = 0 THEN 0.0 ELSE CAST(coalesce(a.energy_100g, 0) AS DOUBLE) / s.s2 END, CASE WHEN s.s3 = 0 THEN 0.0 ELSE CAST(coalesce(a.fat_100g, 0) AS DOUBLE) / s.s3 END, CASE WHEN s.s4 = 0 THEN 0.0 ELSE CAST(coalesce(a.saturated_fat_100g, 0) AS DOUBLE) / s.s4 END, CASE WHEN s.s5 = 0 THEN 0.0 ELSE CAST(coalesce(a.carbohydrates_100g, 0) AS DOUBLE) / s.s5 END, CASE WHEN s.s6 = 0 THEN 0.0 ELSE CAST(coalesce(a.sugars_100g, 0) AS DOUBLE) / s.s6 END, CASE WHEN s.s7 = 0 THEN 0.0 ELSE CAST(coalesce(a.proteins_100g, 0) AS DOUBLE) / s.s7 END, CASE WHEN s.s8 = 0 THEN 0.0 ELSE CAST(coalesce(a.salt_100g, 0) AS DOUBLE) / s.s8 END, CASE WHEN s.s9 = 0 THEN 0.0 ELSE CAST(coalesce(a.sodium_100g, 0) AS DOUBLE) / s.s9 END] AS scaled_features FROM feature_arrivals a, s

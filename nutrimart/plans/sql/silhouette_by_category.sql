-- Squared-Euclidean silhouette of the scaled products grouped by category tag, over all pairs.
WITH r AS (SELECT row_number() OVER () AS rid, categories_tags, completeness, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g, proteins_100g, salt_100g, sodium_100g FROM products
           WHERE categories_tags IS NOT NULL AND completeness IS NOT NULL AND NOT isnan(completeness) AND NOT isinf(completeness) AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND NOT isinf(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND NOT isinf(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND NOT isinf(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND NOT isinf(saturated_fat_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND NOT isinf(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND NOT isinf(sugars_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND NOT isinf(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND NOT isinf(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND NOT isinf(sodium_100g)),
s AS (SELECT coalesce(stddev_samp(completeness), 0.0) AS s0, coalesce(stddev_samp(energy_kcal_100g), 0.0) AS s1, coalesce(stddev_samp(energy_100g), 0.0) AS s2, coalesce(stddev_samp(fat_100g), 0.0) AS s3, coalesce(stddev_samp(saturated_fat_100g), 0.0) AS s4, coalesce(stddev_samp(carbohydrates_100g), 0.0) AS s5, coalesce(stddev_samp(sugars_100g), 0.0) AS s6, coalesce(stddev_samp(proteins_100g), 0.0) AS s7, coalesce(stddev_samp(salt_100g), 0.0) AS s8, coalesce(stddev_samp(sodium_100g), 0.0) AS s9 FROM r),
p AS (SELECT r.rid, r.categories_tags AS label, [CASE WHEN s.s0 = 0 THEN 0.0 ELSE r.completeness / s.s0 END, CASE WHEN s.s1 = 0 THEN 0.0 ELSE r.energy_kcal_100g / s.s1 END, CASE WHEN s.s2 = 0 THEN 0.0 ELSE r.energy_100g / s.s2 END, CASE WHEN s.s3 = 0 THEN 0.0 ELSE r.fat_100g / s.s3 END, CASE WHEN s.s4 = 0 THEN 0.0 ELSE r.saturated_fat_100g / s.s4 END, CASE WHEN s.s5 = 0 THEN 0.0 ELSE r.carbohydrates_100g / s.s5 END, CASE WHEN s.s6 = 0 THEN 0.0 ELSE r.sugars_100g / s.s6 END, CASE WHEN s.s7 = 0 THEN 0.0 ELSE r.proteins_100g / s.s7 END, CASE WHEN s.s8 = 0 THEN 0.0 ELSE r.salt_100g / s.s8 END, CASE WHEN s.s9 = 0 THEN 0.0 ELSE r.sodium_100g / s.s9 END] AS v FROM r, s),
d AS (
  SELECT x.rid, x.label AS own, y.label AS other,
         list_sum(list_transform(list_zip(x.v, y.v), lambda t: (t[1] - t[2]) * (t[1] - t[2]))) AS d2
  FROM p x JOIN p y ON x.rid <> y.rid
),
m AS (SELECT rid, own, other, avg(d2) AS md FROM d GROUP BY ALL),
ab AS (
  SELECT rid, max(CASE WHEN other = own THEN md END) AS a, min(CASE WHEN other <> own THEN md END) AS b
  FROM m GROUP BY rid
),
sc AS (
  SELECT p.rid, CASE WHEN ab.a IS NULL OR greatest(ab.a, ab.b) = 0 THEN 0.0
                     ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
  FROM p LEFT JOIN ab ON ab.rid = p.rid
)
SELECT count(*) AS n_rows, (SELECT count(DISTINCT label) FROM p) AS n_clusters, avg(s) AS silhouette FROM sc

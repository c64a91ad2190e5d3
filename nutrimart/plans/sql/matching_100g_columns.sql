-- After filling, every food_facts column is complete; the first ten whose name holds 100g.
SELECT CAST(row_number() OVER (ORDER BY ordinal) AS INTEGER) AS rank, column_name FROM (
  SELECT 0 AS ordinal, 'completeness' AS column_name FROM (SELECT count(*) AS n, count(coalesce(completeness, 0)) AS p FROM food_facts) WHERE n = p
UNION ALL
  SELECT 1 AS ordinal, 'energy_kcal_100g' AS column_name FROM (SELECT count(*) AS n, count(coalesce(energy_kcal_100g, 0)) AS p FROM food_facts) WHERE n = p
UNION ALL
  SELECT 2 AS ordinal, 'energy_100g' AS column_name FROM (SELECT count(*) AS n, count(coalesce(energy_100g, 0)) AS p FROM food_facts) WHERE n = p
UNION ALL
  SELECT 3 AS ordinal, 'fat_100g' AS column_name FROM (SELECT count(*) AS n, count(coalesce(fat_100g, 0)) AS p FROM food_facts) WHERE n = p
UNION ALL
  SELECT 4 AS ordinal, 'saturated_fat_100g' AS column_name FROM (SELECT count(*) AS n, count(coalesce(saturated_fat_100g, 0)) AS p FROM food_facts) WHERE n = p
UNION ALL
  SELECT 5 AS ordinal, 'carbohydrates_100g' AS column_name FROM (SELECT count(*) AS n, count(coalesce(carbohydrates_100g, 0)) AS p FROM food_facts) WHERE n = p
UNION ALL
  SELECT 6 AS ordinal, 'sugars_100g' AS column_name FROM (SELECT count(*) AS n, count(coalesce(sugars_100g, 0)) AS p FROM food_facts) WHERE n = p
UNION ALL
  SELECT 7 AS ordinal, 'proteins_100g' AS column_name FROM (SELECT count(*) AS n, count(coalesce(proteins_100g, 0)) AS p FROM food_facts) WHERE n = p
UNION ALL
  SELECT 8 AS ordinal, 'salt_100g' AS column_name FROM (SELECT count(*) AS n, count(coalesce(salt_100g, 0)) AS p FROM food_facts) WHERE n = p
UNION ALL
  SELECT 9 AS ordinal, 'sodium_100g' AS column_name FROM (SELECT count(*) AS n, count(coalesce(sodium_100g, 0)) AS p FROM food_facts) WHERE n = p
) WHERE column_name LIKE '%100g%' ORDER BY ordinal LIMIT 10

-- Export rows whose kJ and kcal energies (1 kcal = 4.184 kJ) or salt and sodium (salt = 2.5 x sodium)
-- disagree by more than 5 % of the expected value; both values present, finite and positive.
SELECT code, 'energy' AS "check", energy_kcal_100g * 4.184 AS expected, energy_100g AS actual
FROM products
WHERE energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND NOT isinf(energy_kcal_100g)
  AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND NOT isinf(energy_100g)
  AND energy_kcal_100g > 0 AND energy_100g > 0
  AND abs(energy_100g - energy_kcal_100g * 4.184) > 0.05 * (energy_kcal_100g * 4.184)
UNION ALL
SELECT code, 'salt' AS "check", sodium_100g * 2.5 AS expected, salt_100g AS actual
FROM products
WHERE sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND NOT isinf(sodium_100g)
  AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND NOT isinf(salt_100g)
  AND sodium_100g > 0 AND salt_100g > 0
  AND abs(salt_100g - sodium_100g * 2.5) > 0.05 * (sodium_100g * 2.5)

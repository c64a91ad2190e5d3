-- First five rows of the always-filled columns in a stable order.
SELECT code, created_t, last_modified_t, countries_tags, completeness FROM products
ORDER BY code, last_modified_t, created_t, countries_tags, completeness LIMIT 5

-- Distinct rows of products.
SELECT DISTINCT * FROM products

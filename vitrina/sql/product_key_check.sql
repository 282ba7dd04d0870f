-- Product codes listed more than once, with distinct brands and names among them.
SELECT material, COUNT(*) AS copies, COUNT(DISTINCT brand) AS brands, COUNT(DISTINCT txt) AS names
FROM product_dict WHERE material IS NOT NULL GROUP BY material HAVING COUNT(*) > 1

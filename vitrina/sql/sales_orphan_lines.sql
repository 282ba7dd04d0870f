-- Sales product codes matching no product, with line counts and quantities.
SELECT material, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS qty
FROM receipt_lines s
WHERE NOT EXISTS (SELECT 1 FROM product_dict p WHERE p.material = CASE WHEN regexp_full_match(trim(s.material), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.material) AS INTEGER) END)
GROUP BY material

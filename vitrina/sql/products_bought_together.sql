-- For each product, the five others with the most shared receipts beyond chance.
WITH basket AS (
  SELECT DISTINCT check_nm, material FROM (
    SELECT check_nm, TRY_CAST(CASE WHEN regexp_full_match(trim(material, ' '), '[+-]?[0-9]+') THEN trim(material, ' ') END AS INT) AS material
    FROM receipt_lines WHERE quantity > 0 AND check_nm IS NOT NULL
  ) WHERE material IN (SELECT material FROM product_dict)
), per_product AS (SELECT material, count(*)::HUGEINT AS n FROM basket GROUP BY 1),
total AS (SELECT count(DISTINCT check_nm)::HUGEINT AS r FROM basket),
pairs AS (
  SELECT a.material, b.material AS companion, count(*)::HUGEINT AS receipts
  FROM basket a JOIN basket b USING (check_nm) WHERE a.material <> b.material GROUP BY 1, 2
), ranked AS (
  SELECT p.material, companion, receipts, x.n * y.n AS by_chance, receipts * r AS shared,
    row_number() OVER (PARTITION BY p.material ORDER BY receipts * r - x.n * y.n DESC, companion) AS rank
  FROM pairs p JOIN per_product x ON x.material = p.material JOIN per_product y ON y.material = companion CROSS JOIN total
  WHERE receipts * r > x.n * y.n
)
SELECT material, rank, companion, receipts, shared::DOUBLE / by_chance::DOUBLE AS lift FROM ranked WHERE rank <= 5

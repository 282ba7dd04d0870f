-- Top product by quantity per region in May 2021, among catalogue products.
WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-05-01' AND date < DATE '2021-06-01'
),
j AS (SELECT s.*, p.matdirec AS pm FROM s JOIN product_dict p ON s.mi = p.material),
fact AS (SELECT region, pm, distr_chan, CAST(SUM(quantity) AS BIGINT) AS fq FROM j GROUP BY region, pm, distr_chan),
bs AS (SELECT region, material, mi, CAST(SUM(quantity) AS BIGINT) AS tot FROM j GROUP BY region, material, mi),
best AS (
  SELECT region, material AS top_material, tot AS top_qty FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY tot DESC NULLS LAST, mi, material) AS rn FROM bs
  ) WHERE rn = 1
),
pl AS (
  SELECT region, matdirec, distr_chan, CAST(SUM(quantity) AS BIGINT) AS pq, CASE WHEN regexp_full_match(trim(matdirec), '[+-]?[0-9]+') THEN TRY_CAST(trim(matdirec) AS INTEGER) END AS mdi
  FROM sales_plan WHERE date >= DATE '2021-05-01' AND date < DATE '2021-06-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT region, top_material, top_qty FROM best

-- Reporting view of the mart of month number 1 of any year.
WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date IS NOT NULL AND month(date) = 1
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
  FROM sales_plan WHERE date IS NOT NULL AND month(date) = 1
  GROUP BY region, matdirec, distr_chan
),
m AS (
SELECT pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region
)
SELECT region, region_name, matdirec, distr_chan, channel_name, pct_achieved, top_material, top_brand, top_name, top_price
FROM (SELECT *, CASE WHEN regexp_full_match(trim(top_material), '[+-]?[0-9]+') THEN TRY_CAST(trim(top_material) AS INTEGER) END AS top_code FROM m)
JOIN (SELECT region, txt AS region_name FROM region_dict) USING (region)
JOIN (SELECT distr_chan, txtsh AS channel_name FROM chanel_dict) USING (distr_chan)
JOIN (SELECT material AS top_code, brand AS top_brand, txt AS top_name FROM product_dict) USING (top_code)
JOIN (SELECT region, material AS top_code, price AS top_price FROM price_dict) USING (region, top_code)

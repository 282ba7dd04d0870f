-- Plan and fact for May 2021 fully reconciled, with a placeholder bestseller.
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
SELECT
  CASE WHEN pl.pq IS NOT NULL OR pl.region IS NOT NULL OR pl.matdirec IS NOT NULL OR pl.distr_chan IS NOT NULL OR pl.planned THEN pl.region ELSE f.region END AS region,
  CASE WHEN pl.planned THEN pl.matdirec ELSE CAST(f.pm AS VARCHAR) END AS matdirec,
  CASE WHEN pl.planned THEN pl.distr_chan ELSE f.distr_chan END AS distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  COALESCE(b.top_material, 'Отсутствует') AS top_material
FROM (SELECT *, TRUE AS planned FROM pl) pl
FULL OUTER JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
LEFT JOIN best b ON b.region = (CASE WHEN pl.planned THEN pl.region ELSE f.region END)

-- Plan-fact marts of every month of 2021 over the delivered tables.
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-01-01' AND date < DATE '2021-02-01'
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
  FROM sales_plan WHERE date >= DATE '2021-01-01' AND date < DATE '2021-02-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202101' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-02-01' AND date < DATE '2021-03-01'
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
  FROM sales_plan WHERE date >= DATE '2021-02-01' AND date < DATE '2021-03-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202102' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-03-01' AND date < DATE '2021-04-01'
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
  FROM sales_plan WHERE date >= DATE '2021-03-01' AND date < DATE '2021-04-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202103' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-04-01' AND date < DATE '2021-05-01'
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
  FROM sales_plan WHERE date >= DATE '2021-04-01' AND date < DATE '2021-05-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202104' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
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
SELECT '202105' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-06-01' AND date < DATE '2021-07-01'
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
  FROM sales_plan WHERE date >= DATE '2021-06-01' AND date < DATE '2021-07-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202106' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-07-01' AND date < DATE '2021-08-01'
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
  FROM sales_plan WHERE date >= DATE '2021-07-01' AND date < DATE '2021-08-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202107' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-08-01' AND date < DATE '2021-09-01'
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
  FROM sales_plan WHERE date >= DATE '2021-08-01' AND date < DATE '2021-09-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202108' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-09-01' AND date < DATE '2021-10-01'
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
  FROM sales_plan WHERE date >= DATE '2021-09-01' AND date < DATE '2021-10-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202109' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-10-01' AND date < DATE '2021-11-01'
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
  FROM sales_plan WHERE date >= DATE '2021-10-01' AND date < DATE '2021-11-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202110' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-11-01' AND date < DATE '2021-12-01'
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
  FROM sales_plan WHERE date >= DATE '2021-11-01' AND date < DATE '2021-12-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202111' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)
UNION ALL
SELECT * FROM (WITH
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM receipt_lines WHERE date >= DATE '2021-12-01' AND date < DATE '2022-01-01'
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
  FROM sales_plan WHERE date >= DATE '2021-12-01' AND date < DATE '2022-01-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202112' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)

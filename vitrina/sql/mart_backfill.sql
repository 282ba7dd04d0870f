-- Plan-fact marts of January to July 2021 over the loaded tables: valid facts, dimensions from their files.
SELECT * FROM (WITH product_file AS (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'product.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS asgrp, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS brand, f[4] AS matcateg, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS matdirec, f[6] AS txt, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL), FALSE) OR coalesce(length(f[4]) > 4, FALSE) OR coalesce((f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split) SELECT material, asgrp, brand, matcateg, matdirec, txt FROM typed WHERE line_no > 1 AND NOT rejected),
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM (SELECT * FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100) WHERE date >= DATE '2021-01-01' AND date < DATE '2021-02-01'
),
j AS (SELECT s.*, p.matdirec AS pm FROM s JOIN product_file p ON s.mi = p.material),
fact AS (SELECT region, pm, distr_chan, CAST(SUM(quantity) AS BIGINT) AS fq FROM j GROUP BY region, pm, distr_chan),
bs AS (SELECT region, material, mi, CAST(SUM(quantity) AS BIGINT) AS tot FROM j GROUP BY region, material, mi),
best AS (
  SELECT region, material AS top_material, tot AS top_qty FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY tot DESC NULLS LAST, mi, material) AS rn FROM bs
  ) WHERE rn = 1
),
pl AS (
  SELECT region, matdirec, distr_chan, CAST(SUM(quantity) AS BIGINT) AS pq, CASE WHEN regexp_full_match(trim(matdirec), '[+-]?[0-9]+') THEN TRY_CAST(trim(matdirec) AS INTEGER) END AS mdi
  FROM (SELECT * FROM sales_plan WHERE coalesce(length(region), 0) <= 20 AND coalesce(length(matdirec), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100) WHERE date >= DATE '2021-01-01' AND date < DATE '2021-02-01'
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
SELECT * FROM (WITH product_file AS (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'product.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS asgrp, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS brand, f[4] AS matcateg, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS matdirec, f[6] AS txt, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL), FALSE) OR coalesce(length(f[4]) > 4, FALSE) OR coalesce((f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split) SELECT material, asgrp, brand, matcateg, matdirec, txt FROM typed WHERE line_no > 1 AND NOT rejected),
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM (SELECT * FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100) WHERE date >= DATE '2021-02-01' AND date < DATE '2021-03-01'
),
j AS (SELECT s.*, p.matdirec AS pm FROM s JOIN product_file p ON s.mi = p.material),
fact AS (SELECT region, pm, distr_chan, CAST(SUM(quantity) AS BIGINT) AS fq FROM j GROUP BY region, pm, distr_chan),
bs AS (SELECT region, material, mi, CAST(SUM(quantity) AS BIGINT) AS tot FROM j GROUP BY region, material, mi),
best AS (
  SELECT region, material AS top_material, tot AS top_qty FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY tot DESC NULLS LAST, mi, material) AS rn FROM bs
  ) WHERE rn = 1
),
pl AS (
  SELECT region, matdirec, distr_chan, CAST(SUM(quantity) AS BIGINT) AS pq, CASE WHEN regexp_full_match(trim(matdirec), '[+-]?[0-9]+') THEN TRY_CAST(trim(matdirec) AS INTEGER) END AS mdi
  FROM (SELECT * FROM sales_plan WHERE coalesce(length(region), 0) <= 20 AND coalesce(length(matdirec), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100) WHERE date >= DATE '2021-02-01' AND date < DATE '2021-03-01'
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
SELECT * FROM (WITH product_file AS (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'product.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS asgrp, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS brand, f[4] AS matcateg, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS matdirec, f[6] AS txt, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL), FALSE) OR coalesce(length(f[4]) > 4, FALSE) OR coalesce((f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split) SELECT material, asgrp, brand, matcateg, matdirec, txt FROM typed WHERE line_no > 1 AND NOT rejected),
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM (SELECT * FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100) WHERE date >= DATE '2021-03-01' AND date < DATE '2021-04-01'
),
j AS (SELECT s.*, p.matdirec AS pm FROM s JOIN product_file p ON s.mi = p.material),
fact AS (SELECT region, pm, distr_chan, CAST(SUM(quantity) AS BIGINT) AS fq FROM j GROUP BY region, pm, distr_chan),
bs AS (SELECT region, material, mi, CAST(SUM(quantity) AS BIGINT) AS tot FROM j GROUP BY region, material, mi),
best AS (
  SELECT region, material AS top_material, tot AS top_qty FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY tot DESC NULLS LAST, mi, material) AS rn FROM bs
  ) WHERE rn = 1
),
pl AS (
  SELECT region, matdirec, distr_chan, CAST(SUM(quantity) AS BIGINT) AS pq, CASE WHEN regexp_full_match(trim(matdirec), '[+-]?[0-9]+') THEN TRY_CAST(trim(matdirec) AS INTEGER) END AS mdi
  FROM (SELECT * FROM sales_plan WHERE coalesce(length(region), 0) <= 20 AND coalesce(length(matdirec), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100) WHERE date >= DATE '2021-03-01' AND date < DATE '2021-04-01'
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
SELECT * FROM (WITH product_file AS (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'product.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS asgrp, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS brand, f[4] AS matcateg, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS matdirec, f[6] AS txt, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL), FALSE) OR coalesce(length(f[4]) > 4, FALSE) OR coalesce((f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split) SELECT material, asgrp, brand, matcateg, matdirec, txt FROM typed WHERE line_no > 1 AND NOT rejected),
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM (SELECT * FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100) WHERE date >= DATE '2021-04-01' AND date < DATE '2021-05-01'
),
j AS (SELECT s.*, p.matdirec AS pm FROM s JOIN product_file p ON s.mi = p.material),
fact AS (SELECT region, pm, distr_chan, CAST(SUM(quantity) AS BIGINT) AS fq FROM j GROUP BY region, pm, distr_chan),
bs AS (SELECT region, material, mi, CAST(SUM(quantity) AS BIGINT) AS tot FROM j GROUP BY region, material, mi),
best AS (
  SELECT region, material AS top_material, tot AS top_qty FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY tot DESC NULLS LAST, mi, material) AS rn FROM bs
  ) WHERE rn = 1
),
pl AS (
  SELECT region, matdirec, distr_chan, CAST(SUM(quantity) AS BIGINT) AS pq, CASE WHEN regexp_full_match(trim(matdirec), '[+-]?[0-9]+') THEN TRY_CAST(trim(matdirec) AS INTEGER) END AS mdi
  FROM (SELECT * FROM sales_plan WHERE coalesce(length(region), 0) <= 20 AND coalesce(length(matdirec), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100) WHERE date >= DATE '2021-04-01' AND date < DATE '2021-05-01'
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
SELECT * FROM (WITH product_file AS (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'product.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS asgrp, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS brand, f[4] AS matcateg, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS matdirec, f[6] AS txt, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL), FALSE) OR coalesce(length(f[4]) > 4, FALSE) OR coalesce((f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split) SELECT material, asgrp, brand, matcateg, matdirec, txt FROM typed WHERE line_no > 1 AND NOT rejected),
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM (SELECT * FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100) WHERE date >= DATE '2021-05-01' AND date < DATE '2021-06-01'
),
j AS (SELECT s.*, p.matdirec AS pm FROM s JOIN product_file p ON s.mi = p.material),
fact AS (SELECT region, pm, distr_chan, CAST(SUM(quantity) AS BIGINT) AS fq FROM j GROUP BY region, pm, distr_chan),
bs AS (SELECT region, material, mi, CAST(SUM(quantity) AS BIGINT) AS tot FROM j GROUP BY region, material, mi),
best AS (
  SELECT region, material AS top_material, tot AS top_qty FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY tot DESC NULLS LAST, mi, material) AS rn FROM bs
  ) WHERE rn = 1
),
pl AS (
  SELECT region, matdirec, distr_chan, CAST(SUM(quantity) AS BIGINT) AS pq, CASE WHEN regexp_full_match(trim(matdirec), '[+-]?[0-9]+') THEN TRY_CAST(trim(matdirec) AS INTEGER) END AS mdi
  FROM (SELECT * FROM sales_plan WHERE coalesce(length(region), 0) <= 20 AND coalesce(length(matdirec), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100) WHERE date >= DATE '2021-05-01' AND date < DATE '2021-06-01'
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
SELECT * FROM (WITH product_file AS (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'product.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS asgrp, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS brand, f[4] AS matcateg, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS matdirec, f[6] AS txt, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL), FALSE) OR coalesce(length(f[4]) > 4, FALSE) OR coalesce((f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split) SELECT material, asgrp, brand, matcateg, matdirec, txt FROM typed WHERE line_no > 1 AND NOT rejected),
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM (SELECT * FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100) WHERE date >= DATE '2021-06-01' AND date < DATE '2021-07-01'
),
j AS (SELECT s.*, p.matdirec AS pm FROM s JOIN product_file p ON s.mi = p.material),
fact AS (SELECT region, pm, distr_chan, CAST(SUM(quantity) AS BIGINT) AS fq FROM j GROUP BY region, pm, distr_chan),
bs AS (SELECT region, material, mi, CAST(SUM(quantity) AS BIGINT) AS tot FROM j GROUP BY region, material, mi),
best AS (
  SELECT region, material AS top_material, tot AS top_qty FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY tot DESC NULLS LAST, mi, material) AS rn FROM bs
  ) WHERE rn = 1
),
pl AS (
  SELECT region, matdirec, distr_chan, CAST(SUM(quantity) AS BIGINT) AS pq, CASE WHEN regexp_full_match(trim(matdirec), '[+-]?[0-9]+') THEN TRY_CAST(trim(matdirec) AS INTEGER) END AS mdi
  FROM (SELECT * FROM sales_plan WHERE coalesce(length(region), 0) <= 20 AND coalesce(length(matdirec), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100) WHERE date >= DATE '2021-06-01' AND date < DATE '2021-07-01'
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
SELECT * FROM (WITH product_file AS (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'product.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS asgrp, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS brand, f[4] AS matcateg, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS matdirec, f[6] AS txt, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL), FALSE) OR coalesce(length(f[4]) > 4, FALSE) OR coalesce((f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split) SELECT material, asgrp, brand, matcateg, matdirec, txt FROM typed WHERE line_no > 1 AND NOT rejected),
s AS (
  SELECT region, material, distr_chan, quantity, CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS mi
  FROM (SELECT * FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100) WHERE date >= DATE '2021-07-01' AND date < DATE '2021-08-01'
),
j AS (SELECT s.*, p.matdirec AS pm FROM s JOIN product_file p ON s.mi = p.material),
fact AS (SELECT region, pm, distr_chan, CAST(SUM(quantity) AS BIGINT) AS fq FROM j GROUP BY region, pm, distr_chan),
bs AS (SELECT region, material, mi, CAST(SUM(quantity) AS BIGINT) AS tot FROM j GROUP BY region, material, mi),
best AS (
  SELECT region, material AS top_material, tot AS top_qty FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY tot DESC NULLS LAST, mi, material) AS rn FROM bs
  ) WHERE rn = 1
),
pl AS (
  SELECT region, matdirec, distr_chan, CAST(SUM(quantity) AS BIGINT) AS pq, CASE WHEN regexp_full_match(trim(matdirec), '[+-]?[0-9]+') THEN TRY_CAST(trim(matdirec) AS INTEGER) END AS mdi
  FROM (SELECT * FROM sales_plan WHERE coalesce(length(region), 0) <= 20 AND coalesce(length(matdirec), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100) WHERE date >= DATE '2021-07-01' AND date < DATE '2021-08-01'
  GROUP BY region, matdirec, distr_chan
)
SELECT '202107' AS month, pl.region, pl.matdirec, pl.distr_chan,
  COALESCE(pl.pq, 0) AS plan_qty, COALESCE(f.fq, 0) AS fact_qty,
  CASE WHEN COALESCE(pl.pq, 0) = 0 THEN NULL ELSE CAST(sign(COALESCE(f.fq, 0)) * sign(COALESCE(pl.pq, 0)) * ((2 * abs(1000 * COALESCE(f.fq, 0)) + abs(COALESCE(pl.pq, 0))) // (2 * abs(COALESCE(pl.pq, 0)))) AS DOUBLE) / 10 END AS pct_achieved,
  b.top_material
FROM pl
LEFT JOIN fact f ON f.region = pl.region AND f.distr_chan = pl.distr_chan AND f.pm = pl.mdi
JOIN best b ON b.region = pl.region)

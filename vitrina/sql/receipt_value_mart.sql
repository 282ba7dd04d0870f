-- Sales value and average receipt per region and channel, May to 1 August 2021.
WITH prices AS (
  SELECT region, distr_chan, material AS code, MAX(price) AS price FROM price_dict GROUP BY ALL
),
lines AS (
  SELECT region, distr_chan, check_nm, quantity,
    CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END AS code
  FROM receipt_lines WHERE date BETWEEN DATE '2021-05-01' AND DATE '2021-08-01'
),
valued AS (
  SELECT l.region, l.distr_chan, l.check_nm, CAST(l.quantity AS BIGINT) * p.price AS v
  FROM lines l LEFT JOIN prices p ON p.region = l.region AND p.distr_chan = l.distr_chan AND p.code = l.code
)
SELECT region, distr_chan, CAST(SUM(v) AS BIGINT) AS amount,
  COUNT(DISTINCT check_nm) FILTER (WHERE v IS NOT NULL) AS receipts,
  SUM(v) / NULLIF(COUNT(DISTINCT check_nm) FILTER (WHERE v IS NOT NULL), 0) AS avg_receipt,
  COUNT(*) FILTER (WHERE v IS NULL) AS unpriced_lines
FROM valued GROUP BY region, distr_chan

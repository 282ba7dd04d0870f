-- Quantity and distinct receipts per region, product and channel, 2021-05-01 to 2021-08-01 inclusive.
SELECT region, material, distr_chan, CAST(SUM(quantity) AS BIGINT) AS qnt, COUNT(DISTINCT check_nm) AS chk_cnt
FROM receipt_lines
WHERE date >= DATE '2021-05-01' AND date <= DATE '2021-08-01'
GROUP BY region, material, distr_chan

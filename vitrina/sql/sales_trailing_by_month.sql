-- The trailing three-month mart for every month of 2021.
WITH months AS (
  SELECT CAST(m AS DATE) AS first_day FROM range(DATE '2021-01-01', DATE '2022-01-01', INTERVAL 1 MONTH) t(m)
)
SELECT strftime(first_day, '%Y%m') AS month, region, material, distr_chan,
  CAST(SUM(quantity) AS BIGINT) AS qnt, COUNT(DISTINCT check_nm) AS chk_cnt
FROM receipt_lines JOIN months
  ON date >= CAST(first_day - INTERVAL 3 MONTH AS DATE) AND date <= first_day
GROUP BY ALL

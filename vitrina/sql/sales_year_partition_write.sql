-- Every sales row with its two-year integer range partition, or the default.
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos,
  CASE WHEN year(date) >= 2019 AND year(date) < 2021 THEN '2019'
       WHEN year(date) >= 2021 AND year(date) < 2023 THEN '2021' ELSE 'def' END AS part_id
FROM receipt_lines

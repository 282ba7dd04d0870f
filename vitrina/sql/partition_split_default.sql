-- The monthly sales table after moving January 2022 out of the default partition.
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, CASE WHEN date >= DATE '2022-01-01' AND date < DATE '2022-02-01' THEN '202201' ELSE CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END END AS part_id
FROM receipt_lines

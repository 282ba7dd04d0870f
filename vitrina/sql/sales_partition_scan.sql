-- The rows of the default partition of the monthly sales table.
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos FROM receipt_lines WHERE CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END = 'def'

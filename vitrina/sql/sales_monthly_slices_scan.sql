-- Every sales row tagged with its read slice: the 2021 month, or 'other'.
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'other' END AS slice
FROM receipt_lines

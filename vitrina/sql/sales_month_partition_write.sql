-- Every sales row with its monthly range partition of 2021, or the default.
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END AS part_id FROM receipt_lines

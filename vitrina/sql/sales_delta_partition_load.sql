-- Sales after replacing March to May 2021 with the later extract's rows for those months.
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END AS part_id FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100 AND NOT coalesce(date >= DATE '2021-03-01' AND date < DATE '2021-06-01', FALSE)
UNION ALL
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END AS part_id FROM receipt_line_delta WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100 AND date >= DATE '2021-03-01' AND date < DATE '2021-06-01'

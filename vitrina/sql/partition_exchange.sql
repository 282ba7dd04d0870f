-- The staging table after the exchange: the former May 2021 rows of the sales table.
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100 AND date >= DATE '2021-05-01' AND date < DATE '2021-06-01'

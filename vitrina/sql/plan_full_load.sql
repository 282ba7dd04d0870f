-- The plan table after a full load: valid source rows with their month partition.
SELECT date, region, matdirec, quantity, distr_chan, CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END AS part_id FROM sales_plan WHERE coalesce(length(region), 0) <= 20 AND coalesce(length(matdirec), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100

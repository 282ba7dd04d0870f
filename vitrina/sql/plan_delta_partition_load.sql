-- The plan table after loading January to July 2021 partition by partition.
SELECT date, region, matdirec, quantity, distr_chan, strftime(date, '%Y%m') AS part_id
FROM sales_plan WHERE coalesce(length(region), 0) <= 20 AND coalesce(length(matdirec), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND date >= DATE '2021-01-01' AND date < DATE '2021-08-01'

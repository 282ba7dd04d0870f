-- Sales after deleting rows whose key is in the valid batch and inserting the batch.
WITH batch AS (SELECT * FROM receipt_line_delta WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100),
keys AS (SELECT DISTINCT check_nm, check_pos FROM batch)
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END AS part_id FROM receipt_lines t
WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND coalesce(length(check_nm), 0) <= 100 AND coalesce(length(check_pos), 0) <= 100 AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.check_nm = t.check_nm AND k.check_pos = t.check_pos)
UNION ALL
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END AS part_id FROM batch

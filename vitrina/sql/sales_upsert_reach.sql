-- Partitions of the loaded sales, and whether a valid row of the batch has the key of one of their rows.
WITH loaded AS (SELECT *, CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END AS part_id FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND length(check_nm) <= 100 AND length(check_pos) <= 100),
keys AS (SELECT DISTINCT check_nm, check_pos, true AS named FROM receipt_line_delta WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL AND coalesce(length(region), 0) <= 20 AND coalesce(length(material), 0) <= 20 AND coalesce(length(distr_chan), 0) <= 100 AND length(check_nm) <= 100 AND length(check_pos) <= 100)
SELECT part_id, count(*) AS row_count, count(named) > 0 AS is_read FROM loaded LEFT JOIN keys USING (check_nm, check_pos) GROUP BY part_id

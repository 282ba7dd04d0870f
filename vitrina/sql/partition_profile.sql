-- Declared partitions of the monthly sales table with bounds and row counts.
WITH declared AS (
  SELECT strftime(d, '%Y%m') AS part_id, CAST(d AS DATE) AS range_start, CAST(d + INTERVAL 1 MONTH AS DATE) AS range_end, FALSE AS is_default
  FROM range(DATE '2021-01-01', DATE '2022-01-01', INTERVAL 1 MONTH) t(d)
  UNION ALL SELECT 'def', NULL, NULL, TRUE
),
counts AS (SELECT CASE WHEN date >= DATE '2021-01-01' AND date < DATE '2022-01-01' THEN strftime(date, '%Y%m') ELSE 'def' END AS part_id, COUNT(*) AS n FROM receipt_lines GROUP BY 1)
SELECT d.part_id, d.range_start, d.range_end, d.is_default, COALESCE(c.n, 0) AS row_count
FROM declared d LEFT JOIN counts c ON c.part_id = d.part_id

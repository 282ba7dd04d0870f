-- Receipt and line number pairs occurring more than once.
WITH per_row AS (
  SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, COUNT(*) AS n FROM receipt_lines
  WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL GROUP BY ALL
)
SELECT check_nm, check_pos, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS distinct_rows
FROM per_row GROUP BY check_nm, check_pos HAVING SUM(n) > 1

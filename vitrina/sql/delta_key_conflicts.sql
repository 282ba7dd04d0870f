-- Keys of the delta batch that already exist in the sales source.
WITH b AS (SELECT check_nm, check_pos, date FROM receipt_line_delta WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL),
t AS (SELECT check_nm, check_pos, date FROM receipt_lines WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL),
bk AS (SELECT check_nm, check_pos, COUNT(*) AS batch_rows FROM b GROUP BY 1, 2),
tk AS (SELECT check_nm, check_pos, COUNT(*) AS table_rows FROM t GROUP BY 1, 2),
changed AS (
  SELECT b.check_nm, b.check_pos, bool_or(b.date IS NULL OR t.date IS NULL OR b.date <> t.date) AS date_changed
  FROM b JOIN t ON b.check_nm = t.check_nm AND b.check_pos = t.check_pos GROUP BY 1, 2
)
SELECT bk.check_nm, bk.check_pos, bk.batch_rows, tk.table_rows, c.date_changed
FROM bk JOIN tk USING (check_nm, check_pos) JOIN changed c USING (check_nm, check_pos)

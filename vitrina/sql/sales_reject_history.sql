-- Rows refused by a full load, a load of March to May from the later extract, and an upsert
-- of that extract, with the first later load that resolves or replaces each.
WITH checked AS (
  SELECT 1 AS load_no, * FROM receipt_lines
  UNION ALL SELECT 2, * FROM receipt_line_delta WHERE date >= DATE '2021-03-01' AND date < DATE '2021-06-01'
  UNION ALL SELECT 3, * FROM receipt_line_delta
), judged AS (
  SELECT load_no, date, region, material, distr_chan, quantity, check_nm, check_pos, NULLIF(concat_ws(',',
    CASE WHEN check_nm IS NULL THEN 'check_nm_null' END,
    CASE WHEN check_pos IS NULL THEN 'check_pos_null' END,
    CASE WHEN length(region) > 20 THEN 'region_too_long' END,
    CASE WHEN length(material) > 20 THEN 'material_too_long' END,
    CASE WHEN length(distr_chan) > 100 THEN 'distr_chan_too_long' END,
    CASE WHEN length(check_nm) > 100 THEN 'check_nm_too_long' END,
    CASE WHEN length(check_pos) > 100 THEN 'check_pos_too_long' END), '') AS reasons
  FROM checked
), held AS (
  SELECT load_no, check_nm, check_pos, bool_or(reasons IS NULL) AS valid
  FROM judged WHERE check_nm IS NOT NULL AND check_pos IS NOT NULL GROUP BY ALL
), closed AS (
  SELECT r.*,
    CASE WHEN r.load_no < 2 AND h2.valid THEN 'resolved'
         WHEN r.load_no < 2 AND (h2.valid IS NOT NULL OR (r.date >= DATE '2021-03-01' AND r.date < DATE '2021-06-01')) THEN 'replaced' END AS by2,
    CASE WHEN r.load_no < 3 AND h3.valid THEN 'resolved' WHEN r.load_no < 3 AND h3.valid IS NOT NULL THEN 'replaced' END AS by3
  FROM judged r
  LEFT JOIN held h2 ON h2.load_no = 2 AND h2.check_nm = r.check_nm AND h2.check_pos = r.check_pos
  LEFT JOIN held h3 ON h3.load_no = 3 AND h3.check_nm = r.check_nm AND h3.check_pos = r.check_pos
  WHERE r.reasons IS NOT NULL
)
SELECT load_no, date, region, material, distr_chan, quantity, check_nm, check_pos, reasons,
  coalesce(by2, by3, 'open') AS state, CASE WHEN by2 IS NOT NULL THEN 2 WHEN by3 IS NOT NULL THEN 3 END AS closed_by
FROM closed

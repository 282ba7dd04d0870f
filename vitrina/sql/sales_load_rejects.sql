-- Source sales rows breaking a not-null or length rule, with the rules they break.
SELECT * FROM (
  SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, NULLIF(concat_ws(',',
    CASE WHEN check_nm IS NULL THEN 'check_nm_null' END,
    CASE WHEN check_pos IS NULL THEN 'check_pos_null' END,
    CASE WHEN length(region) > 20 THEN 'region_too_long' END,
    CASE WHEN length(material) > 20 THEN 'material_too_long' END,
    CASE WHEN length(distr_chan) > 100 THEN 'distr_chan_too_long' END,
    CASE WHEN length(check_nm) > 100 THEN 'check_nm_too_long' END,
    CASE WHEN length(check_pos) > 100 THEN 'check_pos_too_long' END), '') AS reasons
  FROM receipt_lines
) WHERE reasons IS NOT NULL

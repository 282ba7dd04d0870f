-- A truncated copy of the sales table: no rows.
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos FROM receipt_lines WHERE FALSE

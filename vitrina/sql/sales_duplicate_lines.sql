-- Identical sales lines occurring more than once.
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos, COUNT(*) AS copies FROM receipt_lines GROUP BY ALL HAVING COUNT(*) > 1

-- Sales lines whose quantity is not positive (NULL passes).
SELECT date, region, material, distr_chan, quantity, check_nm, check_pos FROM receipt_lines WHERE quantity <= 0

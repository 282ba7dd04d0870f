-- The channel dimension under an integer channel code.
SELECT CAST(distr_chan AS INTEGER) AS distr_chan, txtsh FROM chanel_dict

-- The price table read back from its delimited export: exactly the price rows.
SELECT material, region, distr_chan, price FROM price_dict

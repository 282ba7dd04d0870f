-- Every price row with its region list partition, or the default.
SELECT material, region, distr_chan, price,
  CASE region WHEN 'R001' THEN 'r001' WHEN 'R002' THEN 'r002' WHEN 'R003' THEN 'r003' WHEN 'R004' THEN 'r004' ELSE 'def' END AS part_id
FROM price_dict

-- Headerless semicolon-separated lines of the price table.
WITH q AS (
  SELECT
    coalesce(CAST(material AS VARCHAR), '') AS a,
    CASE WHEN region IS NULL THEN '' WHEN region = '' OR regexp_matches(region, '[;"\r\n]') THEN '"' || replace(region, '"', '""') || '"' ELSE region END AS b,
    CASE WHEN distr_chan IS NULL THEN '' WHEN distr_chan = '' OR regexp_matches(distr_chan, '[;"\r\n]') THEN '"' || replace(distr_chan, '"', '""') || '"' ELSE distr_chan END AS c,
    coalesce(CAST(price AS VARCHAR), '') AS d
  FROM price_dict
)
SELECT a || ';' || b || ';' || c || ';' || d AS line FROM q

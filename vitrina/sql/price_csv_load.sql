-- The price dimension loaded from its delivered file: accepted lines after the header.
WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'price.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, f[2] AS region, f[3] AS distr_chan, CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS price, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce(f[1] IS NULL, FALSE) OR coalesce(length(f[2]) > 4, FALSE) OR coalesce(f[2] IS NULL, FALSE) OR coalesce(length(f[3]) > 1, FALSE) OR coalesce(f[3] IS NULL, FALSE) OR coalesce((f[4] IS NOT NULL AND (CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split)
SELECT material, region, distr_chan, price FROM typed WHERE line_no > 1 AND NOT rejected

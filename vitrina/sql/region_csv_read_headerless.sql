-- The region file read with no header line, with the number of rejected lines.
WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'region.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, f[1] AS region, f[2] AS txt, (NOT ok OR coalesce(length(f[1]) > 4, FALSE)) AS rejected FROM split)
SELECT region, txt, (SELECT COUNT(*) FROM typed WHERE rejected) AS rejected FROM typed WHERE NOT rejected

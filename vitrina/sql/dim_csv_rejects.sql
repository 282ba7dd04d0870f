-- Malformed lines of the delivered dimension files with each file's reject count.
WITH r AS (
  SELECT * FROM (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'product.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS asgrp, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS brand, f[4] AS matcateg, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS matdirec, f[6] AS txt, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[2] IS NOT NULL AND (CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL), FALSE) OR coalesce((f[3] IS NOT NULL AND (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL), FALSE) OR coalesce(length(f[4]) > 4, FALSE) OR coalesce((f[5] IS NOT NULL AND (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split) SELECT file_name, line_no, line FROM typed WHERE line_no > 1 AND rejected)
  UNION ALL SELECT * FROM (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'price.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS material, f[2] AS region, f[3] AS distr_chan, CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS price, (NOT ok OR coalesce((f[1] IS NOT NULL AND (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL), FALSE) OR coalesce(f[1] IS NULL, FALSE) OR coalesce(length(f[2]) > 4, FALSE) OR coalesce(f[2] IS NULL, FALSE) OR coalesce(length(f[3]) > 1, FALSE) OR coalesce(f[3] IS NULL, FALSE) OR coalesce((f[4] IS NOT NULL AND (CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NULL), FALSE)) AS rejected FROM split) SELECT file_name, line_no, line FROM typed WHERE line_no > 1 AND rejected)
  UNION ALL SELECT * FROM (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'region.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, f[1] AS region, f[2] AS txt, (NOT ok OR coalesce(length(f[1]) > 4, FALSE)) AS rejected FROM split) SELECT file_name, line_no, line FROM typed WHERE line_no > 1 AND rejected)
  UNION ALL SELECT * FROM (WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'chanel.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, f[1] AS distr_chan, f[2] AS txtsh, (NOT ok OR coalesce(length(f[1]) > 1, FALSE)) AS rejected FROM split) SELECT file_name, line_no, line FROM typed WHERE line_no > 1 AND rejected)
)
SELECT file_name, line_no, line, COUNT(*) OVER (PARTITION BY file_name) AS rejects_in_file FROM r

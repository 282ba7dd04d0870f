-- The chanel dimension loaded from its delivered file: accepted lines after the header.
WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM dim_csv_lines WHERE file_name = 'chanel.csv'
),
shaped AS (SELECT *, regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^";]*);(?:"(?:[^"]|"")*"|[^";]*)') AS ok FROM lines),
split AS (
  SELECT *, CASE WHEN ok THEN list_transform(regexp_extract_all(';' || t, ';("(?:[^"]|"")*"|[^";]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS f
  FROM shaped
),
typed AS (SELECT file_name, line_no, line, f[1] AS distr_chan, f[2] AS txtsh, (NOT ok OR coalesce(length(f[1]) > 1, FALSE)) AS rejected FROM split)
SELECT distr_chan, txtsh FROM typed WHERE line_no > 1 AND NOT rejected

-- Rows per shard of the integer product code modulo 16.
WITH c AS (
  SELECT CAST(((CASE WHEN regexp_full_match(trim(material), '[+-]?[0-9]+') THEN TRY_CAST(trim(material) AS INTEGER) END % 16) + 16) % 16 AS INTEGER) AS shard, COUNT(*) AS row_count
  FROM receipt_lines GROUP BY 1
)
SELECT shard, row_count,
  row_count / SUM(row_count) OVER () AS share,
  CAST(MAX(CASE WHEN shard IS NOT NULL THEN row_count END) OVER () AS DOUBLE)
    / (SUM(CASE WHEN shard IS NOT NULL THEN row_count END) OVER () / 16.0) AS max_over_mean
FROM c

"""Jobs whose outputs are partly open (bucket and shard numbers, ids, clocks)."""

from pyspark.sql import functions as F

from compare import diff, duck_connection
from vitrina import jobs


def test_buckets_follow_the_receipt_number(spark, data_dir):
    df = jobs.sales_bucketed_write(spark, str(data_dir / "odd"))
    assert df.count() == spark.read.parquet(str(data_dir / "odd" / "receipt_lines.parquet")).count()
    per_receipt = df.groupBy("check_nm").agg(F.countDistinct("bucket").alias("n"), F.min("bucket"), F.max("bucket"))
    assert per_receipt.where(F.col("n") > 1).count() == 0
    lo, hi = df.agg(F.min("bucket"), F.max("bucket")).first()
    assert 0 <= lo and hi < 64
    assert df.where(F.col("check_nm").isNull()).select("bucket").distinct().count() <= 1


def test_shards_hold_each_serving_row_once(spark, data_dir):
    d = str(data_dir / "sf0.01")
    sharded = jobs.serving_sharded_copy(spark, d)
    plain = jobs.serving_copy(spark, d)
    assert not diff([tuple(r) for r in sharded.drop("shard").collect()], [tuple(r) for r in plain.collect()])
    shards = {r.shard for r in sharded.select("shard").collect()}
    assert shards <= {0, 1, 2, 3}


def test_audit_append_numbers_accepted_requests(spark, data_dir):
    d = str(data_dir / "odd")
    got = jobs.audit_log_append(spark, d)
    cols = ["log_id", "log_type", "log_msg", "log_location", "is_error"]
    want = duck_connection(d).execute(
        """
        WITH r AS (SELECT DISTINCT ON (request_id) * FROM audit_requests ORDER BY request_id),
        a AS (SELECT * FROM r WHERE upper(log_type) IN ('INFO', 'ERROR') AND log_location IS NOT NULL)
        SELECT (SELECT max(log_id) FROM audit_log) + row_number() OVER (ORDER BY request_id) AS log_id,
          upper(log_type), coalesce(log_msg, 'empty'), lower(log_location), upper(log_type) = 'ERROR'
        FROM a
        """
    ).fetchall()
    assert not diff([tuple(r) for r in got.select(*cols).collect()], want)
    assert got.select("log_timestamp", "log_user").distinct().count() == 1

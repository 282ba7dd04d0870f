"""Streaming jobs: results independent of the split into batches and of restarts."""

from pyspark.sql import functions as F

from compare import diff
from vitrina.plans import checks, loads, marts
from vitrina.session import fresh_dir
from vitrina.streaming import audit as audit_stream
from vitrina.streaming.ingest import start_ingest
from vitrina.streaming.mart import start_mart_stream
from vitrina.streaming.sources import stream_files
from vitrina.streaming.upsert import start_upsert_stream


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate parquet files in ``folder`` (one per batch)."""
    tagged = df.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def drain(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_ingest_survives_restart(spark, data_dir):
    src = spark.read.parquet(str(data_dir / "odd" / "receipt_lines.parquet"))
    base = fresh_dir(spark, "test-ingest")
    folders = split_into_files(src, f"{base}/input", 3)
    arriving = f"{base}/arriving"
    from vitrina import jobs

    wh, _ = jobs.new_warehouse(spark, "test-ingest", with_log=False)
    for step, folder in enumerate(folders):
        spark.read.parquet(folder).write.parquet(f"{arriving}/batch{step}.parquet")
        stream = stream_files(spark, arriving, src.schema, files_per_batch=1, recursive=True)
        drain([start_ingest(wh, stream, f"{base}/ckpt")])
    got = [tuple(r) for r in wh.table("sales").collect()]
    expected = src.where(checks.quality.rule_reasons(checks.SALES).isNull()).withColumn(
        "part_id", loads.fact_partitions().route(F.col("date"))
    )
    assert not diff(got, [tuple(r) for r in expected.collect()])
    assert wh.table("sales_rejects").count() == checks.sales_load_rejects(src).count()
    # a batch whose checkpoint entry was lost runs again and adds nothing
    again = stream_files(spark, arriving, src.schema, files_per_batch=1, recursive=True)
    drain([start_ingest(wh, again, f"{base}/ckpt-lost")])
    assert wh.table("sales").count() == len(got)


def test_mart_stream_matches_batch_mart(spark, data_dir):
    d = data_dir / "sf0.001"
    sales, plan, product = (spark.read.parquet(str(d / f"{n}.parquet")) for n in ("receipt_lines", "sales_plan", "product_dict"))
    from vitrina import jobs

    wh, _ = jobs.new_warehouse(spark, "test-mart-stream", with_log=False)
    base = f"{wh.root}/input"
    s_folders = split_into_files(sales, f"{base}/sales", 2)
    p_folders = split_into_files(plan, f"{base}/plan", 2)
    for step in range(2):
        spark.read.parquet(s_folders[step]).write.parquet(f"{base}/s_arriving/{step}.parquet")
        spark.read.parquet(p_folders[step]).write.parquet(f"{base}/p_arriving/{step}.parquet")
        q = start_mart_stream(
            wh,
            stream_files(spark, f"{base}/s_arriving", sales.schema, files_per_batch=1, recursive=True),
            stream_files(spark, f"{base}/p_arriving", plan.schema, files_per_batch=1, recursive=True),
            product,
            "202105",
            f"{wh.root}/ckpt",
            4,
        )
        drain([q])
    got = [tuple(r) for r in wh.table("plan_fact_202105").collect()]
    want = [tuple(r) for r in marts.plan_fact_mart(sales, plan, product, "202105").collect()]
    assert not diff(got, want)


def test_audit_stream_counts_each_request_once(spark, data_dir):
    d = data_dir / "odd"
    requests = spark.read.parquet(str(d / "audit_requests.parquet"))
    existing = spark.read.parquet(str(d / "audit_log.parquet"))
    from vitrina import jobs

    wh, _ = jobs.new_warehouse(spark, "test-audit-stream", with_log=False)
    base = f"{wh.root}/input"
    folders = split_into_files(requests.unionByName(requests.limit(50)), base, 3)
    for step, folder in enumerate(folders):
        spark.read.parquet(folder).write.parquet(f"{base}/arriving/{step}.parquet")
        q = audit_stream.start_audit_stream(
            wh, stream_files(spark, f"{base}/arriving", requests.schema, files_per_batch=1, recursive=True), existing, f"{wh.root}/ckpt", 4
        )
        drain([q])
    rows = audit_stream.streamed_rows(wh).collect()
    accepted = requests.dropDuplicates(["request_id"]).where(
        F.upper("log_type").isin("INFO", "ERROR") & F.col("log_location").isNotNull()
    )
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in accepted.collect())
    top = existing.agg(F.max("log_id")).first()[0]
    ids = [r.log_id for r in sorted(rows, key=lambda r: r.log_id)]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert wh.table("logs").count() == existing.count() + len(rows)


def test_stream_upsert_equals_batch_upsert(spark, data_dir):
    d = data_dir / "sf0.001"
    lines = spark.read.parquet(str(d / "receipt_lines.parquet"))
    delta = spark.read.parquet(str(d / "receipt_line_delta.parquet"))
    from vitrina import jobs

    wh, log = jobs.new_warehouse(spark, "test-upsert-stream")
    loads.load_sales_full(wh, log, lines)
    base = f"{wh.root}/input"
    # made for the test: one key in both batches, with different quantities
    repeated = delta.where("check_nm IS NOT NULL AND check_pos IS NOT NULL").limit(1).withColumn("quantity", F.lit(77))
    delta = delta.unionByName(spark.createDataFrame(repeated.collect(), delta.schema)).checkpoint()
    split_into_files(delta, f"{base}/arriving", 2)
    q = start_upsert_stream(wh, stream_files(spark, f"{base}/arriving", delta.schema, files_per_batch=1, recursive=True), f"{wh.root}/ckpt")
    drain([q])
    got = [tuple(r) for r in wh.table("sales").collect()]
    wh2, log2 = jobs.new_warehouse(spark, "test-upsert-batch")
    loads.load_sales_full(wh2, log2, lines)
    loads.upsert(wh2, log2, loads.SALES_TABLE, delta, ["check_nm", "check_pos"])
    assert not diff(got, [tuple(r) for r in wh2.table("sales").collect()])


def test_audit_stream_with_bounded_dedup_state(spark, data_dir):
    d = data_dir / "sf0.001"
    requests = spark.read.parquet(str(d / "audit_requests.parquet"))
    existing = spark.read.parquet(str(d / "audit_log.parquet"))
    from vitrina import jobs

    wh, _ = jobs.new_warehouse(spark, "test-audit-watermark", with_log=False)
    base = f"{wh.root}/input"
    requests.unionByName(requests).coalesce(1).write.parquet(f"{base}/arriving/0.parquet")
    q = audit_stream.start_audit_stream(
        wh,
        stream_files(spark, f"{base}/arriving", requests.schema, recursive=True),
        existing,
        f"{wh.root}/ckpt",
        4,
        dedup_delay="3650 days",
    )
    drain([q])
    rows = audit_stream.streamed_rows(wh).collect()
    accepted = requests.dropDuplicates(["request_id"]).where(
        F.upper("log_type").isin("INFO", "ERROR") & F.col("log_location").isNotNull()
    )
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in accepted.collect())

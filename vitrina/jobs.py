"""Runnable jobs: each takes a session and the folder of delivered tables and
returns the job's result as a DataFrame.

Jobs that write do so into a fresh warehouse (a new folder under the session's
shared checkpoint folder and a new database) and return what they read back, so a
job can be run repeatedly and side by side. The month and window parameters default
to the values of the regular monthly refresh and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.audit import AuditLog, numbered_log_rows
from vitrina.functions.cipher import caesar_shift
from vitrina.functions.months import month_first_day, months_between_keys, shift_months
from vitrina.operators.balance import balance
from vitrina.operators.layout import (
    DEFAULT_PART,
    RangeSpec,
    bucket_of,
    code_shard,
    partition_profile as profile_of,
    route_by_list,
    shard_skew,
)
from vitrina.operators.quality import rule_reasons
from vitrina.plans import analysis, backfill, checks, deliveries, key_index, loads, marts, periods, restatement, runs, serving
from vitrina.plans.publish import (
    MART_SPEC_COLUMNS,
    REPORT_VIEW,
    bind_report_view,
    publish_mart,
    publish_trailing,
    report_sql,
)
from vitrina.plans.rejects import reject_history
from vitrina.session import fresh_dir, shared_dir
from vitrina.sources.delimited import format_records, parse_records, read_exported, write_records
from vitrina.sources.parquet import read_source
from vitrina.sources.remote import read_declared, read_monthly_slices
from vitrina.specs import CHANEL, DIMENSIONS, LOGS, PRICE, PRODUCT, REGION, SALES, Column, TableSpec
from vitrina.warehouse import Warehouse

MART_MONTH = "202105"
TRAILING_MONTH = "202108"
ANY_YEAR_MONTH = "202101"
YEAR_START, YEAR_END = dt.date(2021, 1, 1), dt.date(2022, 1, 1)


def new_warehouse(spark: SparkSession, label: str, with_log: bool = True) -> tuple[Warehouse, AuditLog | None]:
    """A fresh warehouse for one run, with its audit log."""
    wh = Warehouse(spark, fresh_dir(spark, label), f"vitrina_{uuid.uuid4().hex[:10]}")
    return wh, (AuditLog(wh) if with_log else None)


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def _sales(spark, d):
    return _src(spark, d, "receipt_lines").select(*SALES.names)


# -- marts ----------------------------------------------------------------------------
def plan_fact_mart(spark: SparkSession, source_dir: str, month: str = MART_MONTH) -> DataFrame:
    """Build and publish the month's plan-fact mart (table ``plan_fact_<month>``)."""
    wh, log = new_warehouse(spark, "plan_fact_mart")
    mart = marts.plan_fact_mart(
        _sales(spark, source_dir), _src(spark, source_dir, "sales_plan"), _src(spark, source_dir, "product_dict"), month
    )
    _dims_as_views(wh, source_dir)
    publish_mart(wh, log, month, mart)
    return wh.table(f"plan_fact_{month}")


def region_bestseller(spark: SparkSession, source_dir: str, month: str = MART_MONTH) -> DataFrame:
    """Top product by quantity per region for the month, among products in the dimension."""
    return marts.region_bestseller(_sales(spark, source_dir), _src(spark, source_dir, "product_dict"), month)


def _dims_as_views(wh: Warehouse, source_dir: str) -> None:
    """Expose the delivered dimension tables in the warehouse without copying them."""
    for name, src in (("region", "region_dict"), ("chanel", "chanel_dict"), ("product", "product_dict"), ("price", "price_dict")):
        path = f"{source_dir.rstrip('/')}/{src}.parquet"
        wh.view(name, f"SELECT * FROM parquet.`{path}`")


def plan_fact_report(spark: SparkSession, source_dir: str, month: str = MART_MONTH) -> DataFrame:
    """Publish the month's mart and the reporting view ``v_plan_fact`` over it."""
    wh, log = new_warehouse(spark, "plan_fact_report")
    mart = marts.plan_fact_mart(
        _sales(spark, source_dir), _src(spark, source_dir, "sales_plan"), _src(spark, source_dir, "product_dict"), month
    )
    publish_mart(wh, log, month, mart, with_view=False)
    _dims_as_views(wh, source_dir)
    bind_report_view(wh, month)
    return wh.table(REPORT_VIEW)


def _pure_report(spark, source_dir, month, price_by_channel):
    mart = marts.plan_fact_mart(
        _sales(spark, source_dir), _src(spark, source_dir, "sales_plan"), _src(spark, source_dir, "product_dict"), month
    )
    return marts.plan_fact_report(
        mart,
        _src(spark, source_dir, "region_dict"),
        _src(spark, source_dir, "chanel_dict"),
        _src(spark, source_dir, "product_dict"),
        _src(spark, source_dir, "price_dict"),
        price_by_channel=price_by_channel,
    )


def plan_fact_report_channel_price(spark: SparkSession, source_dir: str, month: str = MART_MONTH) -> DataFrame:
    """The reporting rows with the bestseller priced for the row's own sales channel."""
    return _pure_report(spark, source_dir, month, True)


def plan_fact_mart_any_year(spark: SparkSession, source_dir: str, month: str = ANY_YEAR_MONTH) -> DataFrame:
    """The plan-fact mart with the original filter: the month number in any year."""
    return marts.plan_fact_mart(
        _sales(spark, source_dir),
        _src(spark, source_dir, "sales_plan"),
        _src(spark, source_dir, "product_dict"),
        month,
        any_year=True,
    )


def plan_fact_report_any_year(spark: SparkSession, source_dir: str, month: str = ANY_YEAR_MONTH) -> DataFrame:
    """The reporting view over the mart that takes the month number in any year."""
    wh, _ = new_warehouse(spark, "plan_fact_report_any_year", with_log=False)
    mart = TableSpec("plan_fact_any_year", MART_SPEC_COLUMNS)
    wh.replace(mart, plan_fact_mart_any_year(spark, source_dir, month))
    _dims_as_views(wh, source_dir)
    wh.view(f"{REPORT_VIEW}_any_year", report_sql(wh, mart.name))
    return wh.table(f"{REPORT_VIEW}_any_year")


def plan_fact_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the late batch of receipt lines changes in the year's reported plan-fact figures."""
    wh, log = new_warehouse(spark, "plan_fact_restatement")
    loads.load_sales_full(wh, log, _sales(spark, source_dir))
    loads.load_plan_full(wh, log, _src(spark, source_dir, "sales_plan"))
    _dims_as_views(wh, source_dir)
    months = months_between_keys(YEAR_START, YEAR_END)
    return restatement.restate(wh, log, _src(spark, source_dir, "receipt_line_delta"), months)


def receipt_value_mart(spark: SparkSession, source_dir: str, month: str = TRAILING_MONTH) -> DataFrame:
    """Sales value and average receipt per region and channel over the three months before ``month``."""
    return marts.receipt_value_mart(_sales(spark, source_dir), _src(spark, source_dir, "price_dict"), month)


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """From which to which delivered price file each price was in force."""
    return deliveries.price_history(_src(spark, source_dir, "dim_csv_deliveries"))


def load_failure_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log every delivered dimension file that a load refuses; return the new log rows."""
    wh, _ = new_warehouse(spark, "load_failure_log", with_log=False)
    wh.replace(LOGS, _src(spark, source_dir, "audit_log"))
    specs = {file_name: DIMENSIONS[name] for name, file_name in runs.DIMENSION_FILES.items()}
    rows = deliveries.refused_load_rows(_src(spark, source_dir, "dim_csv_deliveries"), wh.table(LOGS.name), specs)
    new_rows = spark.read.parquet(wh.write_version("refused_loads", rows).path)
    wh.append(LOGS, new_rows)
    return new_rows


def plan_fact_full_reconcile(spark: SparkSession, source_dir: str, month: str = MART_MONTH) -> DataFrame:
    """Plan and fact fully reconciled: unplanned sales kept, placeholder bestseller where a region has none."""
    return marts.plan_fact_mart(
        _sales(spark, source_dir),
        _src(spark, source_dir, "sales_plan"),
        _src(spark, source_dir, "product_dict"),
        month,
        keep_unmatched=True,
    )


def plan_fact_year(spark: SparkSession, source_dir: str, first: str = "202101", last: str = "202112") -> DataFrame:
    """The plan-fact mart of every month from ``first`` to ``last`` in one pass, tagged with its month."""
    months = months_between_keys(month_first_day(first), shift_months(month_first_day(last), 1))
    return marts.plan_fact_months(
        _sales(spark, source_dir), _src(spark, source_dir, "sales_plan"), _src(spark, source_dir, "product_dict"), months
    )


def sales_trailing_mart(spark: SparkSession, source_dir: str, month: str = TRAILING_MONTH) -> DataFrame:
    """Build and publish the trailing three-month mart (table ``mart``)."""
    wh, log = new_warehouse(spark, "sales_trailing_mart")
    publish_trailing(wh, log, month, marts.sales_trailing_mart(_sales(spark, source_dir), month))
    return wh.table("mart")


def sales_trailing_mart_approx(spark: SparkSession, source_dir: str, month: str = TRAILING_MONTH) -> DataFrame:
    """The trailing mart with sketched distinct receipt counts, for very large sales tables."""
    return marts.sales_trailing_mart(_sales(spark, source_dir), month, approx=True)


def sales_trailing_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trailing mart for every month of 2021 in one pass."""
    return marts.sales_trailing_by_month(_sales(spark, source_dir), "202101", "202112")


def sales_forecast(spark: SparkSession, source_dir: str, first: str = "202107", last: str = "202112") -> DataFrame:
    """Expected and actual quantity of every fact group in each month of half a year."""
    return analysis.sales_forecast(_sales(spark, source_dir), _src(spark, source_dir, "product_dict"), first, last)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products that most exceed chance in being bought together with each product."""
    shared_dir(spark)
    return analysis.products_bought_together(_sales(spark, source_dir), _src(spark, source_dir, "product_dict"))


def receipt_counts_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and receipts of every period of 2021 at every level, from stored daily summaries."""
    wh, _ = new_warehouse(spark, "receipt_counts_by_period", with_log=False)
    wh.replace(periods.DAILY, periods.daily_summaries(_sales(spark, source_dir), _src(spark, source_dir, "product_dict")))
    return periods.counts_by_period(wh.table(periods.DAILY.name), YEAR_START.year)


# -- checks ---------------------------------------------------------------------------
def sales_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source sales rows the load would quarantine, with the rules they break."""
    return checks.sales_load_rejects(_sales(spark, source_dir))


def sales_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt and line number pairs carried by more than one sales row."""
    return checks.sales_key_check(_sales(spark, source_dir))


def delta_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the delta batch already present in the sales source, before an upsert replaces them."""
    return checks.delta_key_conflicts(_src(spark, source_dir, "receipt_line_delta"), _sales(spark, source_dir))


def product_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product codes listed more than once, which would multiply joined sales."""
    return checks.product_key_check(_src(spark, source_dir, "product_dict"))


def sales_quantity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines failing the positive-quantity check (NULL passes)."""
    return checks.sales_quantity_check(_sales(spark, source_dir))


def sales_orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales product codes that match no product and so drop out of every mart."""
    return checks.sales_orphan_lines(_sales(spark, source_dir), _src(spark, source_dir, "product_dict"))


def sales_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines extracted more than once, with their number of copies."""
    return checks.sales_duplicate_lines(_sales(spark, source_dir))


def dim_csv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed lines of the delivered dimension files, with each file's reject count."""
    return checks.dimension_file_rejects(_src(spark, source_dir, "dim_csv_lines"))


def distribution_skew(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Rows per shard when sales are distributed by product code, to expose hot products."""
    return shard_skew(_sales(spark, source_dir), code_shard(F.col("material"), shards), shards)


# -- text -----------------------------------------------------------------------------
def text_caesar_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encrypt or decrypt each message with the letter-shift cipher."""
    m = _src(spark, source_dir, "cipher_messages")
    return m.select(
        "msg_id", caesar_shift(F.col("msg"), F.col("lang"), F.col("mode"), F.col("step")).alias("result")
    )


# -- sources and sinks ------------------------------------------------------------------
def sales_monthly_slices_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The remote sales table read in monthly slices of 2021 plus one for all other dates."""
    return read_monthly_slices(spark, _sales(spark, source_dir), "date", YEAR_START, YEAR_END)


def federated_chanel_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel dimension read in place under a declared integer channel code."""
    return read_declared(_src(spark, source_dir, "chanel_dict"), {"distr_chan": "int", "txtsh": "string"})


def price_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the price table as headerless delimited text files, then read the records as text."""
    return format_records(price_csv_reload(spark, source_dir), PRICE)


def price_csv_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the price table as delimited text and read the files back; the rows equal
    the price table's (empty text stays distinct from NULL, line breaks are kept)."""
    path = fresh_dir(spark, "price_csv_export")
    write_records(_src(spark, source_dir, "price_dict"), PRICE, path)
    return read_exported(spark, path, PRICE)


def _dim_load(spark, source_dir, spec, file_name):
    wh, log = new_warehouse(spark, f"{spec.name}_csv_load")
    lines = loads.file_lines(_src(spark, source_dir, "dim_csv_lines"), file_name)
    loads.load_dimension(wh, log, spec, lines)
    return wh.table(spec.name).select(*spec.names)


def product_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the product dimension from its delivered file."""
    return _dim_load(spark, source_dir, PRODUCT, "product.csv")


def price_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the price dimension from its delivered file, stored in region list partitions."""
    return _dim_load(spark, source_dir, PRICE, "price.csv")


def region_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the region dimension from its delivered file."""
    return _dim_load(spark, source_dir, REGION, "region.csv")


def chanel_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the sales channel dimension from its delivered file."""
    return _dim_load(spark, source_dir, CHANEL, "chanel.csv")


def region_csv_read_headerless(spark: SparkSession, source_dir: str, reject_limit: int = 10) -> DataFrame:
    """Read the region file with no header line; fail at ``reject_limit`` rejects."""
    lines = loads.file_lines(_src(spark, source_dir, "dim_csv_lines"), "region.csv")
    parsed = parse_records(lines, REGION)
    rejected = parsed.where(F.col("reasons").isNotNull()).count()
    if rejected >= reject_limit:
        raise loads.LoadRejected(f"region.csv: {rejected} rejected lines (limit {reject_limit})")
    return parsed.where(F.col("reasons").isNull()).select(*REGION.names, F.lit(rejected).cast("bigint").alias("rejected"))


# -- partitioning and layout --------------------------------------------------------------
MONTHLY_SALES = SALES.with_partition()


def _monthly_sales_table(spark, source_dir) -> Warehouse:
    wh, _ = new_warehouse(spark, "sales_monthly")
    routed = _sales(spark, source_dir).withColumn("part_id", loads.fact_partitions().route(F.col("date")))
    wh.replace(MONTHLY_SALES, routed, properties=loads.declaration(loads.fact_partitions()))
    return wh


def sales_month_partition_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales rows stored in monthly partitions of 2021 plus a default partition."""
    return _monthly_sales_table(spark, source_dir).table("sales")


def sales_year_partition_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales rows routed to two-year integer ranges of their year plus a default."""
    wh, _ = new_warehouse(spark, "sales_by_year")
    spec = RangeSpec.every(2019, 2023, 2)
    routed = _sales(spark, source_dir).withColumn("part_id", spec.route(F.year("date")))
    wh.replace(TableSpec("sales_by_year", MONTHLY_SALES.columns, partition_by="part_id"), routed)
    return wh.table("sales_by_year")


def price_list_partition_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price rows stored in list partitions by region code plus a default."""
    wh, _ = new_warehouse(spark, "price_by_region")
    routed = route_by_list(_src(spark, source_dir, "price_dict"), "region", loads.PRICE_LISTS, DEFAULT_PART)
    wh.replace(loads.PRICE_TABLE, routed)
    return wh.table("price")


def partition_split_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move January 2022 out of the default partition of the monthly sales table."""
    wh = _monthly_sales_table(spark, source_dir)
    loads.split_default_partition(wh, MONTHLY_SALES, "202201", dt.date(2022, 1, 1), dt.date(2022, 2, 1))
    return wh.table("sales")


def partition_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared partitions of the monthly sales table with bounds and row counts."""
    wh = _monthly_sales_table(spark, source_dir)
    return profile_of(spark, loads.declared_partitions(wh, "sales"), wh.table("sales"))


def sales_partition_scan(spark: SparkSession, source_dir: str, part: str = DEFAULT_PART) -> DataFrame:
    """The rows of one partition of the monthly sales table (default: the default partition)."""
    wh = _monthly_sales_table(spark, source_dir)
    return wh.table("sales").where(F.col("part_id") == part).select(*SALES.names)


def sales_bucketed_write(spark: SparkSession, source_dir: str, buckets: int = 64) -> DataFrame:
    """Store the sales rows as a table bucketed (and sorted) by receipt number.

    The rows are first shuffled by the hash that gives the bucket ids, modulo a multiple
    of ``buckets`` that follows the session's shuffle partitions: each task then holds
    rows of one bucket, a large table's buckets are spread over several tasks and files,
    and all lines of a receipt stay in one file. Lines without a receipt share a bucket but
    not a task: they are spread over as many files as their number needs.
    """
    tasks = buckets * max(1, round(int(spark.conf.get("spark.sql.shuffle.partitions")) / buckets))
    wh, _ = new_warehouse(spark, "sales_bucketed")
    path = wh.new_path("sales_bucketed")
    lines = _sales(spark, source_dir)
    on_receipts = lines.where(F.col("check_nm").isNotNull()).repartition(tasks, "check_nm")
    (
        on_receipts.unionByName(lines.where(F.col("check_nm").isNull()).hint("rebalance"))
        .write.mode("errorifexists")
        .option("path", path)
        .bucketBy(buckets, "check_nm")
        .sortBy("check_nm")
        .saveAsTable(wh.name("sales_bucketed"))
    )
    return wh.table("sales_bucketed").withColumn("bucket", bucket_of(F.col("check_nm"), buckets))


SHARDED_SALES = TableSpec("sales_sharded", (*SALES.columns, Column("shard", "int")), partition_by="shard")


def sales_balanced_distribution(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Store the sales rows in shards of nearly equal size by product; return each product's rows per shard."""
    wh, _ = new_warehouse(spark, "sales_balanced", with_log=False)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index")]
    rows = _src(spark, source_dir, "receipt_lines").select(*SALES.names, *place)
    wh.replace(SHARDED_SALES, balance(rows, "material", ["file", "row_index"], shards))
    return wh.table(SHARDED_SALES.name).groupBy("material", "shard").agg(F.count("*").alias("row_count"))


def table_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a table shaped like the sales table, fill it, empty it, read it, drop it."""
    wh, _ = new_warehouse(spark, "table_lifecycle")
    src = _sales(spark, source_dir)
    spec = TableSpec("sales_copy", tuple(Column(f.name, f.dataType.simpleString()) for f in src.schema.fields))
    wh.ensure(spec)
    src.write.insertInto(wh.name(spec.name))
    empty = wh.new_path(spec.name)
    wh.write_empty(spec, empty)
    wh.publish(spec, empty)
    result = wh.table(spec.name).checkpoint(eager=True)
    wh.drop(spec.name)
    return result


# -- loads ----------------------------------------------------------------------------
def sales_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the sales table with the valid rows of the remote extract."""
    wh, log = new_warehouse(spark, "sales_full_load")
    loads.load_sales_full(wh, log, _sales(spark, source_dir))
    return wh.table("sales")


ORDERS = TableSpec(
    "orders",
    (Column("id", "bigint"), Column("dt", "date"), Column("amt", "decimal(10,2)"), Column("load_user", "string")),
).with_partition()


def declared_table_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders into a table declared for the months of 1995 to 2001 only."""
    wh, log = new_warehouse(spark, "declared_table_load")
    orders = _src(spark, source_dir, "orders").select(
        F.col("o_orderkey").alias("id"), F.col("o_orderdate").alias("dt"), F.col("o_totalprice").alias("amt")
    )
    months = RangeSpec.monthly(dt.date(1995, 1, 1), dt.date(2002, 1, 1), default=None)
    defaults = {"amt": F.lit(0), "load_user": F.lit(spark.sparkContext.sparkUser())}
    loads.load_declared(wh, log, ORDERS, orders, months, "dt", defaults)
    return wh.table(ORDERS.name)


def plan_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the plan table with the valid rows of the remote plan extract."""
    wh, log = new_warehouse(spark, "plan_full_load")
    loads.load_plan_full(wh, log, _src(spark, source_dir, "sales_plan"))
    return wh.table("plan")


def sales_delta_partition_load(
    spark: SparkSession, source_dir: str, start: str = "2021-03-01", end: str = "2021-06-01"
) -> DataFrame:
    """Replace the months of a window of the sales table with a later extract's rows."""
    wh, log = new_warehouse(spark, "sales_delta_partition_load")
    loads.load_sales_full(wh, log, _sales(spark, source_dir))
    delta = _src(spark, source_dir, "receipt_line_delta")
    loads.replace_months(wh, log, loads.SALES_TABLE, delta, dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    return wh.table("sales")


def sales_delta_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the delta batch to the sales table by receipt and line number."""
    wh, log = new_warehouse(spark, "sales_delta_upsert")
    loads.load_sales_full(wh, log, _sales(spark, source_dir))
    loads.upsert(wh, log, loads.SALES_TABLE, _src(spark, source_dir, "receipt_line_delta"), checks.SALES_KEY)
    return wh.table("sales")


def sales_upsert_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which partitions of the sales table an indexed upsert of the delta batch has to read for its keys."""
    wh, log = new_warehouse(spark, "sales_upsert_reach")
    loads.load_sales_full(wh, log, _sales(spark, source_dir))
    key_index.index_keys(wh, loads.SALES_TABLE, checks.SALES_KEY)
    batch = _src(spark, source_dir, "receipt_line_delta")
    keys = batch.where(rule_reasons(SALES).isNull()).select(*checks.SALES_KEY).distinct()
    reached = key_index.partitions_with_keys(wh, loads.SALES_TABLE, checks.SALES_KEY, keys)
    sizes = wh.table("sales").groupBy("part_id").agg(F.count("*").alias("row_count"))
    return sizes.withColumn("is_read", F.col("part_id").isin(reached))


def sales_reject_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a full load, a load of three months and an upsert refuse, and which of it later loads close."""
    wh, log = new_warehouse(spark, "sales_reject_history")
    delta = _src(spark, source_dir, "receipt_line_delta")
    loads.load_sales_full(wh, log, _sales(spark, source_dir))
    loads.replace_months(wh, log, loads.SALES_TABLE, delta, dt.date(2021, 3, 1), dt.date(2021, 6, 1))
    loads.upsert(wh, log, loads.SALES_TABLE, delta, checks.SALES_KEY)
    return reject_history(wh, loads.SALES_TABLE)


def partition_exchange(spark: SparkSession, source_dir: str, part: str = "202105") -> DataFrame:
    """Swap the sales table's month partition with a staging table of the delta's rows."""
    wh, log = new_warehouse(spark, "partition_exchange")
    loads.load_sales_full(wh, log, _sales(spark, source_dir))
    delta = _src(spark, source_dir, "receipt_line_delta").select(*SALES.names)
    staged = loads.valid_rows_in_month(delta, part)
    staging = TableSpec("sales_stage", SALES.columns)
    wh.replace(staging, staged)
    loads.exchange_partition(wh, loads.SALES_TABLE, part, staging.name)
    return wh.table(staging.name)


def plan_delta_partition_load(
    spark: SparkSession, source_dir: str, start: str = "2021-01-01", end: str = "2021-08-01"
) -> DataFrame:
    """Load a window of months of the plan table partition by partition."""
    wh, log = new_warehouse(spark, "plan_delta_partition_load")
    loads.replace_months(
        wh, log, loads.PLAN_TABLE, _src(spark, source_dir, "sales_plan"),
        dt.date.fromisoformat(start), dt.date.fromisoformat(end),
    )
    return wh.table("plan")


# -- serving --------------------------------------------------------------------------
def _serving(spark, source_dir, month):
    wh, log = new_warehouse(spark, "serving_copy")
    mart = marts.plan_fact_mart(
        _sales(spark, source_dir), _src(spark, source_dir, "sales_plan"), _src(spark, source_dir, "product_dict"), month
    )
    publish_mart(wh, log, month, mart, with_view=False)
    serving.publish_serving(wh, wh.table(f"plan_fact_{month}"))
    return wh


def serving_copy(spark: SparkSession, source_dir: str, month: str = MART_MONTH) -> DataFrame:
    """Copy the month's mart to the serving table with 32-bit quantities, sorted by region."""
    return _serving(spark, source_dir, month).table(serving.SERVING.name)


def serving_sharded_copy(spark: SparkSession, source_dir: str, month: str = MART_MONTH, shards: int = 4) -> DataFrame:
    """Spread the serving copy over random shards and read it back as one table."""
    wh = _serving(spark, source_dir, month)
    view = serving.publish_shards(wh, wh.table(serving.SERVING.name), shards)
    return wh.table(view)


def serving_layer_refresh(spark: SparkSession, source_dir: str, month: str = "202102") -> DataFrame:
    """Copy the month's mart and the four dimensions to the serving tables; return the mart's copy."""
    wh, log = new_warehouse(spark, "serving_layer")
    mart = marts.plan_fact_mart(
        _sales(spark, source_dir), _src(spark, source_dir, "sales_plan"), _src(spark, source_dir, "product_dict"), month
    )
    publish_mart(wh, log, month, mart, with_view=False)
    one_decimal = F.col("pct_achieved").cast("decimal(38,1)")
    copies = {"mart": wh.table(f"plan_fact_{month}").withColumn("pct_achieved", one_decimal)}
    copies |= {name: _src(spark, source_dir, f"{name}_dict") for name in DIMENSIONS}
    serving.publish_serving_layer(wh, copies, serving.SERVING_LAYER)
    return wh.table(serving.SERVING_LAYER["mart"].name)


# -- audit log ------------------------------------------------------------------------
def audit_log_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the waiting log events to (a copy of) the audit log; return the new rows."""
    wh, _ = new_warehouse(spark, "audit_log_append")
    wh.replace(LOGS, _src(spark, source_dir, "audit_log"))
    rows, rejected = numbered_log_rows(_src(spark, source_dir, "audit_requests"), wh.table(LOGS.name))
    stats = wh.write_version("logs_batch", rows, None)
    new_rows = spark.read.parquet(stats.path)
    wh.append(LOGS, new_rows.select(*LOGS.names))
    wh.replace(TableSpec("logs_rejects", tuple(Column(f.name, f.dataType.simpleString()) for f in rejected.schema.fields)), rejected)
    return new_rows.select(*LOGS.names)


# -- whole runs -----------------------------------------------------------------------
def warehouse_refresh(spark: SparkSession, source_dir: str, month: str = MART_MONTH) -> DataFrame:
    """Refresh run: both facts, four dimensions from their files, the month's mart and view."""
    wh, log = new_warehouse(spark, "warehouse_refresh")
    return runs.warehouse_refresh(
        wh,
        log,
        _sales(spark, source_dir),
        _src(spark, source_dir, "sales_plan"),
        _src(spark, source_dir, "dim_csv_lines"),
        month,
    )


def mart_backfill(spark: SparkSession, source_dir: str, first: str = "202101", last: str = "202107") -> DataFrame:
    """Backfill run: dimensions, months of both facts by partition, one mart per month."""
    wh, log = new_warehouse(spark, "mart_backfill")
    return runs.mart_backfill(
        wh,
        log,
        _sales(spark, source_dir),
        _src(spark, source_dir, "sales_plan"),
        _src(spark, source_dir, "dim_csv_lines"),
        first,
        last,
    )


def backfill_resume(spark: SparkSession, source_dir: str, first: str = "202101", last: str = "202107") -> DataFrame:
    """Which steps a backfill runs when it starts, when it is resumed, and after a correction of the sales."""
    wh, log = new_warehouse(spark, "backfill_resume")
    plan, dim_lines = _src(spark, source_dir, "sales_plan"), _src(spark, source_dir, "dim_csv_lines")
    sales, corrected = _sales(spark, source_dir), sales_delta_partition_load(spark, source_dir)
    runs_of = [(sales, "202104"), (sales, None), (corrected, None)]
    outcomes = [backfill.run_backfill(wh, log, s, plan, dim_lines, first, last, until) for s, until in runs_of]
    numbered = [o.select(F.lit(i).alias("run"), "*") for i, o in enumerate(outcomes, 1)]
    return numbered[0].unionByName(numbered[1]).unionByName(numbered[2])


# -- streams --------------------------------------------------------------------------
def _stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    from vitrina.streaming.sources import is_folder, stream_files

    schema = _src(spark, source_dir, name).schema
    if is_folder(spark, f"{source_dir}/{name}.parquet"):
        return stream_files(spark, f"{source_dir}/{name}.parquet", schema)
    return stream_files(spark, source_dir, schema, file_glob=f"{name}.parquet")


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def sales_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest arriving receipt lines continuously (here: until the stream is drained)."""
    from vitrina.streaming.ingest import start_ingest

    wh, _ = new_warehouse(spark, "sales_stream_ingest", with_log=False)
    _await([start_ingest(wh, _stream(spark, source_dir, "receipt_lines"), f"{wh.root}/checkpoints/ingest")])
    return wh.table("sales")


def plan_fact_mart_stream(spark: SparkSession, source_dir: str, month: str = MART_MONTH) -> DataFrame:
    """Keep the month's mart current from streams of sales and plan rows."""
    from vitrina.streaming.mart import start_mart_stream

    wh, _ = new_warehouse(spark, "plan_fact_mart_stream")
    query = start_mart_stream(
        wh,
        _stream(spark, source_dir, "receipt_lines").select(*SALES.names),
        _stream(spark, source_dir, "sales_plan"),
        _src(spark, source_dir, "product_dict"),
        month,
        f"{wh.root}/checkpoints/mart",
        spark.sparkContext.defaultParallelism,
    )
    _await([query])
    return wh.table(f"plan_fact_{month}")


def audit_log_stream_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append arriving log events to the audit log continuously; return the new rows."""
    from vitrina.streaming.audit import start_audit_stream, streamed_rows

    wh, _ = new_warehouse(spark, "audit_log_stream", with_log=False)
    query = start_audit_stream(
        wh,
        _stream(spark, source_dir, "audit_requests"),
        _src(spark, source_dir, "audit_log"),
        f"{wh.root}/checkpoints/audit",
        spark.sparkContext.defaultParallelism,
    )
    _await([query])
    return streamed_rows(wh)


def sales_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales table, then apply the stream of new and corrected lines by key."""
    from vitrina.streaming.upsert import start_upsert_stream

    wh, log = new_warehouse(spark, "sales_stream_upsert")
    loads.load_sales_full(wh, log, _sales(spark, source_dir))
    query = start_upsert_stream(wh, _stream(spark, source_dir, "receipt_line_delta"), f"{wh.root}/checkpoints/upsert")
    _await([query])
    return wh.table("sales")


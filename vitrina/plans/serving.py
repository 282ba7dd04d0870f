"""Serving copies of the marts and dimensions: declared types, sorted storage, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.layout import interleaved, random_shard
from vitrina.specs import CHANEL, PRICE, PRODUCT, REGION, Column, TableSpec
from vitrina.warehouse import Warehouse, _q

SERVING = TableSpec(
    "plan_fact_serving",
    (
        Column("region", "string"),
        Column("matdirec", "string"),
        Column("distr_chan", "string"),
        Column("plan_qty", "int"),
        Column("fact_qty", "int"),
        Column("pct_achieved", "double"),
        Column("top_material", "string"),
    ),
    sort_by=("region",),
)

#: The mart with its percent as text, and the dimensions, as the serving layer shows them.
SERVING_LAYER = {
    "mart": TableSpec(
        "serving_mart",
        tuple(Column(c.name, "string") if c.name == "pct_achieved" else c for c in SERVING.columns),
        sort_by=("region",),
    ),
    "product": TableSpec("serving_product", PRODUCT.columns),
    "price": TableSpec("serving_price", PRICE.columns),
    "region": TableSpec("serving_region", REGION.columns),
    "chanel": TableSpec("serving_chanel", (Column("distr_chan", "int"), *CHANEL.columns[1:])),
}


def declared_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns in their types; a value that does not fit its type fails the job."""

    def fit(column: Column) -> F.Column:
        value = F.col(column.name)
        converted = value.try_cast(column.dtype)
        refusal = F.concat(F.lit(f"{column.name} is no {column.dtype}: "), value.cast("string"))
        unfit = value.isNotNull() & converted.isNull()
        return F.when(unfit, F.raise_error(refusal)).otherwise(converted).alias(column.name)

    return rows.select(*map(fit, spec.columns))


def publish_serving(wh: Warehouse, rows: DataFrame, spec: TableSpec = SERVING) -> int:
    """Replace a serving table with ``rows``, stored in the declared order.

    Range partitioning followed by a sort inside each partition gives files whose row
    groups are ordered and non-overlapping, so filters skip them by their statistics. A
    value that does not fit fails the write before the table is repointed, leaving the
    previous copy.
    """
    fitted = declared_rows(rows, spec)
    if spec.sort_by:
        fitted = fitted.repartitionByRange(*spec.sort_by)
    return wh.replace(spec, fitted, sort_within=list(spec.sort_by) or None).rows


def publish_clustered(wh: Warehouse, rows: DataFrame, spec: TableSpec, by: list[str], files: int) -> int:
    """Replace a serving table with ``rows``, stored so that a filter on any column in ``by`` skips files.

    ``files`` is how many parts the rows are cut into; the more, the finer a filter selects.
    """
    fitted = declared_rows(rows, spec)
    keyed = fitted.withColumn("_near", interleaved(fitted, by)).repartitionByRange(files, "_near").sortWithinPartitions("_near", *by)
    return wh.replace(spec, keyed).rows


def publish_serving_layer(wh: Warehouse, copies: dict[str, DataFrame], specs: dict[str, TableSpec]) -> dict[str, int]:
    """Replace several serving tables together, each under its declared schema.

    Earlier copies stay until all new ones are written; if one fails, none changes.
    """
    with wh.together():
        return {name: publish_serving(wh, rows, specs[name]) for name, rows in copies.items()}


def publish_shards(wh: Warehouse, serving: DataFrame, shards: int = 4, seed: int = 17) -> str:
    """Spread serving rows over ``shards`` tables at random and expose them as one view.

    One write, partitioned by the random shard; each shard folder becomes its own
    table and a ``UNION ALL`` view reads them all with the shard number.
    """
    base = wh.new_path("serving_shards")
    rows = serving.withColumn("shard", random_shard(shards, seed))
    rows.write.mode("errorifexists").partitionBy("shard").parquet(base)
    selects = []
    for k in range(shards):
        name = f"{SERVING.name}_shard{k}"
        folder = f"{base}/shard={k}"
        spec = TableSpec(name, SERVING.columns)
        if not _exists_folder(wh, folder):
            folder = wh.new_path(name)
            wh.write_empty(spec, folder)
        wh.publish(spec, folder, name)
        selects.append(f"SELECT *, {k} AS shard FROM {_q(wh.name(name))}")
    view = f"{SERVING.name}_all"
    wh.view(view, " UNION ALL ".join(selects))
    return view


def _exists_folder(wh: Warehouse, folder: str) -> bool:
    jvm = wh.spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(wh.spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


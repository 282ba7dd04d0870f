"""Passing texts to Python tasks in Arrow batches beside the rest of their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_texts(
    docs: DataFrame,
    carried: list[str],
    added: T.StructType,
    work: Callable[[], Callable[[list], dict]],
    text: str = "text",
) -> DataFrame:
    """Apply a function of many texts to a table, keeping the columns ``carried``.

    ``work()`` is called once in each task and returns a function that takes a list of
    texts (UTF-8 bytes or None) and gives a list of values for each column in ``added``.
    The carried columns travel as one struct under their own names, so they may be
    called anything, and come first in the result.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("doc"), F.col(text).cast("binary").alias("text"))
    schema = T.StructType([packed.schema["doc"], T.StructField("found", added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        apply = work()
        fields = list(to_arrow_schema(added))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # bounds what long texts need at once
                part = batch.slice(start, 500)
                found = apply(part.column("text").to_pylist())
                columns = [pa.array(found[f.name], type=f.type) for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.StructArray.from_arrays(columns, fields=fields)], names=["doc", "found"]
                )

    mapped = packed.mapInArrow(run, schema)
    return mapped.select(*[F.col(f"doc.`{c}`") for c in carried], *[F.col(f"found.{f.name}").alias(f.name) for f in added])

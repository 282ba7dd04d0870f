"""Counts of all words of a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .languages import LETTERS
from .store import keep

#: Different words that a task counts before it passes them on.
MOST_WORDS = 400_000


def word_counts(
    docs: DataFrame, separators: bytes | None = LETTERS, text: str = "text", split: Callable[[bytes], Iterable[str]] | None = None
) -> DataFrame:
    """``word`` (UTF-8 bytes, A-Z in lower case) and ``count`` over all whole texts.

    ``separators`` maps each byte to what it counts as, white space between words; without
    it, words are whatever stands between ASCII white space. With ``split``, words are what
    it returns for a text. Each task sums up its own words before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])
            counts.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                text = value.as_py()
                if text and split:
                    counts.update(split(text))
                elif text:
                    counts.update(text.translate(separators).split() if separators else text.lower().split())
                if len(counts) > MOST_WORDS:
                    yield flush()
        yield flush()

    parts = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "word binary, count bigint")
    return keep(parts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")

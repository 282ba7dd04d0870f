"""Training corpus from crawled documents: the stages in order, and a run over a folder.

Each stage takes a session, the documents that its predecessor kept and the folder of
tables, and returns the documents that go on. The last adds the number of their shard.

Odd documents have a defined fate in each stage. Language identification drops NULL texts and
texts without letters. Texts without words count as copies of each other. Mixing leaves them
out, as they add no words. Repeated texts are copies, so the one with the smallest id stays.
A NULL source is a source like others. Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.jobs import table
from vitrina.llm.languages import keep_identified, train_languages
from vitrina.llm.leaks import remove_leaks
from vitrina.llm.mixing import mix_documents
from vitrina.llm.near_texts import near_text_groups
from vitrina.llm.sharding import shard_documents
from vitrina.llm.store import keep

SHARDS = 16


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no identifiable language; fill in missing languages."""
    return keep_identified(docs, train_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicate texts."""
    groups = near_text_groups(docs, shingle=4, distance=4)
    copies = keep(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of the benchmark; drop documents that consist mostly of them."""
    return remove_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its share of words, repeating small sources."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the documents' shards: contiguous, and of nearly equal size in bytes."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each stage's result."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)

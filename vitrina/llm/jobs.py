"""The text jobs over a folder of tables: each takes a session and the folder, and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .archives import find_revisits, read_archives, write_archives
from .class_model import score_texts, train_class_model
from .disclosure import KINDS, find_disclosures
from .languages import predict_languages, train_languages
from .leaks import find_leaks
from .main_text import extract_main_texts
from .mixing import plan_mix, word_count
from .near_texts import near_text_groups
from .sharding import assign_shards, text_bytes
from .store import keep
from .toxicity import score_toxicity, train_toxicity
from .vectors import link_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_text_groups(table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 contiguous shards of nearly equal size."""
    sized = table(spark, folder, "documents").select(
        "doc_id", text_bytes("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    return assign_shards(sized, "doc_id", "size", 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with sources weighing 1, 2 and 3 in turn takes of every document."""
    sized = table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    taken = F.col("epochs") * F.col("size") + F.col("extra")
    return plan_mix(keep(sized, "words")).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items."""
    found = find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def _remainder(divisor: int) -> Column:
    """Rest of a document id's CRC-32, by which rows are held out from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(docs.select("doc_id", "text"), table(spark, folder, "labels").where(_remainder(3) != 1))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = train_languages(docs.where(_remainder(4) != 2))
    return predict_languages(docs, model, ["doc_id"]).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms near it that reveal it."""
    found = find_disclosures(table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        rank = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS)), strict=True) for x in pair])
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("everything", F.concat("spans", "terms")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(listed("spans"), 256).alias("base_sha256"), listed("everything").alias("spans")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the archives written for all pages."""
    pages = table(spark, folder, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    chunks = read_archives(write_archives(pages, find_revisits(pages)), payloads=False)
    return chunks.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.9 or more."""
    return link_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a class-based model of six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train_class_model(docs.where(_remainder(7) != 2))
    return score_texts(docs, model).select(
        "doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, adverts, comments and markup."""
    return extract_main_texts(table(spark, folder, "pages"), ["page_id", "url"])

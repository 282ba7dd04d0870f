"""Mixing sources to target weights.

Each source gets a budget of words. Its documents are put into a random but repeatable
order by a hash of their id, and taken until the running word total meets the budget;
a budget above the source's own size repeats the source in whole epochs first. The
order's value at the cut is all that is needed to decide about a document, so the texts
are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .prefix_sums import running_totals
from .store import keep

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_order(doc_id: str | Column, seed: int) -> Column:
    return F.xxhash64(doc_id, F.lit(seed))


def source_targets(sources: DataFrame, weight: str, most_epochs: int) -> DataFrame:
    """Add ``target``: the words each source gives to a mix as large as all sources.

    ``sources`` has one row for each source with its ``source_size`` and a weight above
    zero. Targets follow the weights but stop at ``most_epochs`` times a source's size;
    what is cut off is shared among the others by weight, until none is above its limit.
    That is a water level: ordered by limit per weight, the sources below the level get
    their limit and the rest share what remains.
    """
    limit = F.col("source_size") * most_epochs
    level = Window.orderBy("full_at")  # one row for each source
    ranked = sources.withColumn("full_at", limit / F.col(weight)).withColumns(
        {
            "whole": F.sum("source_size").over(Window.partitionBy()),
            "limits_below": F.sum(limit).over(level),
            "weights_above": F.sum(weight).over(Window.partitionBy()) - F.sum(weight).over(level),
        }
    )
    full = F.col("limits_below") + F.col("full_at") * F.col("weights_above") <= F.col("whole")
    every = Window.partitionBy()
    shared = ranked.withColumn("full", full).withColumns(
        {
            "left": F.col("whole") - F.sum(F.when(F.col("full"), limit).otherwise(0)).over(every),
            "weights_left": F.sum(F.when(~F.col("full"), F.col(weight)).otherwise(0)).over(every),
        }
    )
    open_share = F.col("left") * F.col(weight) / F.nullif(F.col("weights_left"), F.lit(0))
    target = F.when(F.col("full"), limit.cast("double")).otherwise(F.least(limit.cast("double"), open_share))
    return shared.select(*sources.columns, F.coalesce(target, F.lit(0.0)).alias("target"))


def weigh_in_turn(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by name with NULL last, the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    chosen = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    return sizes.withColumn("weight", chosen)


def plan_mix(sized: DataFrame, most_epochs: int = 3, seed: int = 1) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``sized`` has ``doc_id``, ``source`` (NULL is a source) and ``size`` in words. Added
    are ``source_size``, ``target``, ``epochs`` (how often the document is taken whole)
    and ``extra`` (words taken from the one document at which a budget ends). Documents
    without words take none, and an empty table gives an empty mix.
    """
    ordered = sized.withColumn("mix_key", mixing_order("doc_id", seed))
    placed = running_totals(ordered, "size", ["mix_key"], group="source")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = keep(source_targets(weigh_in_turn(sizes), "weight", most_epochs), "targets")
    per_source = targets.withColumn("budget", F.round("target").cast("long")).select(
        F.col("source").alias("of_source"),
        "source_size",
        "target",
        F.expr("if(source_size > 0, budget div source_size, 0)").alias("rounds"),
        "budget",
    )
    rest = F.col("budget") - F.col("rounds") * F.col("source_size") - F.col("before")
    taken = F.greatest(F.lit(0), F.least("size", rest))
    whole = (F.col("size") > 0) & (taken == F.col("size"))
    return (
        placed.join(per_source, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("epochs", F.col("rounds") + whole.cast("long"))
        .withColumn("extra", F.when(whole, 0).otherwise(taken))
        .select("doc_id", "source", "size", "mix_key", "source_size", "target", "rounds", "epochs", "extra")
    )


def mix_documents(docs: DataFrame, most_epochs: int = 3, seed: int = 1) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, none cut short.

    The document at which a source's budget ends is taken if at least half of it fits.
    Columns are those of ``docs``, which needs ``doc_id``, ``source`` and ``text``.
    Documents without words add nothing to a budget and are left out.
    """
    words = word_count("text")
    sized = keep(docs.select("doc_id", "source", words.alias("size")), "words")
    plan = plan_mix(sized, most_epochs, seed)
    included = (F.col("epochs") > F.col("rounds")) | (2 * F.col("extra") >= F.col("size")) & (F.col("extra") > 0)
    cuts = keep(
        plan.groupBy("source").agg(F.max("rounds").alias("rounds"), F.max(F.when(included, F.col("mix_key"))).alias("last_key")),
        "cuts",
    ).select(F.col("source").alias("of_source"), "rounds", "last_key")
    packed = docs.select(F.struct("*").alias("doc"))
    again = F.coalesce((mixing_order("doc.doc_id", seed) <= F.col("last_key")).cast("long"), F.lit(0))
    copies = F.when(F.col("doc.text").rlike(WORD), F.col("rounds") + again).otherwise(0)
    return (
        packed.join(cuts, F.col("doc.source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", copies.cast("int"))
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )

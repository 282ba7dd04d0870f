"""A class-based bigram language model for scoring texts.

Words are put into classes by exchange clustering: each word moves to the class in which the
classes of neighbouring words predict each other best. The most frequent words do so one
after the other, until few move. The other words of the dictionary then move all at once:
one pass over the corpus counts the classes beside each of them, and each takes the class
that gains most. Words seen once, which stand for unseen ones, and words beyond the
dictionary share one open class.

A text's probability is the product over its words of how likely the word's class follows
the one before, and how likely the word is within its class. Every word of the training
corpus is counted; words beyond the dictionary that tasks hold are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import keep
from .textrows import map_texts
from .word_counts import word_counts

#: Words that are exchanged one after the other, and the number of classes.
CLUSTERED = 2000
CLASSES = 64
#: Words that one task moves together.
BLOCK = 500
#: Words whose counts every task holds, about 30 MB; any number of others may exist.
DICTIONARY = 200_000
#: What a seen word gives up to the unseen ones in the open class.
DISCOUNT = 0.5
#: Weight of a class's own frequency against what is known of the class before it.
SMOOTHING = 20.0


def _weigh(x):
    import numpy as np

    return x * np.log(np.maximum(x, 1))


def gain_of_joining(table, after, before, loop, classes: int):
    """What the likelihood of the class bigrams gains if a word joins each of the first ``classes``.

    ``table`` counts the bigrams without the word; ``after`` and ``before`` count the classes
    beside it, and ``loop`` how often it follows itself.
    """
    import numpy as np

    rows, columns = table[:classes], table[:, :classes].T
    gain = (_weigh(rows + after) - _weigh(rows)).sum(axis=1) + (_weigh(columns + before) - _weigh(columns)).sum(axis=1)
    inner = np.diag(table)[:classes]
    a, b = after[:classes], before[:classes]
    gain += _weigh(inner + a + b + loop) + _weigh(inner) - _weigh(inner + a) - _weigh(inner + b)
    # a class is followed by the word as often wherever the word goes, and follows it as often
    for sums, more in ((rows.sum(axis=1) + b, after.sum() + loop), (columns.sum(axis=1) + a, before.sum() + loop)):
        gain -= _weigh(sums + more) - _weigh(sums)
    return gain


def exchange(pairs, words: int, classes: int, rounds: int = 12):
    """Classes of the first ``words`` rows and columns of a matrix of neighbour counts.

    The remaining rows keep a class each. Words are taken by frequency and moved to the
    class that raises the likelihood of the class bigrams most.
    """
    import numpy as np

    total = len(pairs)
    of = np.concatenate([np.arange(words) % classes, classes + np.arange(total - words)])
    count = classes + total - words
    one = np.zeros((total, count))
    one[np.arange(total), of] = 1
    table = one.T @ pairs @ one
    for _ in range(rounds):
        moves = 0
        for w in range(words):
            own, loop = of[w], pairs[w, w]
            after = np.bincount(of, pairs[w], count)
            before = np.bincount(of, pairs[:, w], count)
            after[own] -= loop
            before[own] -= loop
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= loop
            gain = gain_of_joining(table, after, before, loop, classes)
            best = int(gain.argmax())
            if gain[best] <= gain[own] + 1e-9:
                best = own
            moves += best != own
            of[w] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += loop
        if moves <= words // 200:
            break
    return of, table


@dataclass
class ClassModel:
    counts: DataFrame  # word, count: all words of the training corpus
    tokens: int
    types: int
    texts: int
    shared: object  # broadcast: dictionary words with counts, word classes, class transitions, class sizes


def _places(words: list[bytes], place: dict[bytes, int]):
    """Each word's place in the dictionary, or -1."""
    import numpy as np

    return np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))


def _neighbour_counts(docs: DataFrame, words: list[bytes], of):
    """How often each number follows each other one, as a matrix.

    ``of`` numbers the ``words`` and, in its last place, all others; the highest number
    stands for a text's edge.
    """
    import numpy as np

    shared, size = docs.sparkSession.sparkContext.broadcast((words, of)), int(of[-1]) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = shared.value
        place = {w: i for i, w in enumerate(known)}
        totals = np.zeros(size * size, np.int64)
        for batch in batches:
            for value in batch.column(0):
                codes = numbers[_places((value.as_py() or b"").lower().split(), place)]
                path = np.concatenate([[size - 1], codes, [size - 1]])
                np.add.at(totals, path[:-1] * size + path[1:], 1)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["pair", "n"])

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "pair bigint, n bigint")
    summed = parts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most size * size rows
    pairs = np.zeros(size * size)
    pairs[summed.column("pair").to_numpy()] = summed.column("n").to_numpy()
    return pairs.reshape(size, size)


def _exchange_at_once(docs: DataFrame, words: list[bytes], of, moving, table):
    """Classes of all words after those ``moving`` have each taken the one that gains most.

    Tasks count the classes beside each moving word and pass them on in blocks of words, so
    that a task can add up a block from all others in a small matrix.
    """
    import numpy as np

    size = len(table)
    classes, width = size - 2, 2 * size + 1  # classes after a word, before it, and the word after itself
    shared = docs.sparkSession.sparkContext.broadcast((words, of, moving, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers, moves, _ = shared.value
        moves = np.append(moves, False)
        place = {w: i for i, w in enumerate(known)}
        held: list = []

        def blocks() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            names, starts = np.unique(keys // (BLOCK * width), return_index=True)
            cut = [a.astype(t) for a, t in ((keys, np.int64), (n, np.int32))]
            rows = [[part.tobytes() for part in np.split(a, starts[1:])] for a in cut]
            return pa.RecordBatch.from_arrays([pa.array(names), *(pa.array(r, pa.binary()) for r in rows)], ["block", "keys", "n"])

        for batch in batches:
            for value in batch.column(0):
                places = _places((value.as_py() or b"").lower().split(), place)
                path = np.concatenate([[size - 1], numbers[places], [size - 1]])
                at = np.flatnonzero(moves[places])
                twice = at[at + 1 < len(places)]
                twice = twice[places[twice] == places[twice + 1]]
                first = places[at] * width
                held += [first + path[at + 2], first + size + path[at], places[twice] * width + 2 * size]
            if sum(map(len, held)) > 2_000_000:
                yield blocks()
        if sum(map(len, held)):
            yield blocks()

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, _, bigrams = shared.value
        of_block, beside = None, np.zeros(BLOCK * width)

        def best() -> pa.RecordBatch:
            rows = beside.reshape(BLOCK, width)
            found = np.flatnonzero(rows.any(axis=1))
            chosen = []
            for row in rows[found]:
                after, before, loop = row[:size].copy(), row[size : 2 * size].copy(), row[-1]
                without = bigrams.copy()
                after[classes] -= loop
                before[classes] -= loop
                without[classes] -= after
                without[:, classes] -= before
                without[classes, classes] -= loop
                chosen.append(int(gain_of_joining(without, after, before, loop, classes).argmax()))
            return pa.RecordBatch.from_arrays([pa.array(found + of_block * BLOCK), pa.array(chosen, pa.int64())], ["place", "class"])

        for batch in batches:
            for block, keys, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != of_block:
                    if of_block is not None:
                        yield best()
                    of_block, beside = block, np.zeros(BLOCK * width)
                beside[np.frombuffer(keys, np.int64) - block * BLOCK * width] += np.frombuffer(n, np.int32)
        if of_block is not None:
            yield best()

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "block bigint, keys binary, n binary")
    moved = parts.repartition("block").sortWithinPartitions("block").mapInArrow(move, "place bigint, class bigint").toArrow()
    of = of.copy()
    of[moved.column("place").to_numpy()] = moved.column("class").to_numpy()
    return of


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest frequency that no more than ``most`` words reach."""
    step = F.floor(F.log2("count") * 16)
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # a few hundred at most
    lowest, held = float("inf"), 0
    for row in steps:
        held += row["count"]
        if held > most:
            break
        lowest = row["step"]
    return counts.where(step >= lowest) if steps and lowest < float("inf") else counts.limit(0)


def train_class_model(docs: DataFrame, clustered: int = CLUSTERED, classes: int = CLASSES, dictionary: int = DICTIONARY) -> ClassModel:
    """Learn from all whole texts of ``docs``; NULL texts are empty, an empty table is allowed."""
    import numpy as np

    counts = word_counts(docs, None)
    texts = docs.count()
    types, words = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    top = _frequent(counts, dictionary).toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    known, frequency = top.column("word").to_pylist(), top.column("count").to_numpy()
    clustered = min(clustered, len(known))
    of, table = exchange(_neighbour_counts(docs, known[:clustered], np.arange(clustered + 1)), clustered, classes)
    of = np.concatenate([of[:clustered], np.full(len(known) + 1 - clustered, classes)])  # the last place is for all other words
    moving = (np.arange(len(known)) >= clustered) & (frequency > 1)
    if moving.any():
        of = _exchange_at_once(docs, known, of, moving, table)
        table = _neighbour_counts(docs, known, of)
    sizes = table.sum(axis=0)
    share = (sizes + 1) / (sizes.sum() + len(sizes))
    follow = np.log10((table + SMOOTHING * share) / (table.sum(axis=1, keepdims=True) + SMOOTHING))
    shared = docs.sparkSession.sparkContext.broadcast((known, frequency, of, follow, sizes))
    return ClassModel(counts, words + texts, types + (texts > 0), texts, shared)


SCORED = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()),
        T.StructField("base", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rare", T.ArrayType(T.StructType([T.StructField("word", T.BinaryType()), T.StructField("n", T.LongType())]))),
    ]
)


def score_texts(docs: DataFrame, model: ClassModel, key: str = "doc_id") -> DataFrame:
    """For each document its log10 probability: ``score`` of this model, ``base_score`` of word counts.

    Also ``n_tokens`` (words and the end of the text) and ``n_known`` (those seen in
    training). The base adds one to every count. NULL texts have only their end. Rows may
    share a key; each is returned.
    """
    shared, texts = model.shared, model.texts

    def work():
        import numpy as np

        known, frequency, of, follow, sizes = shared.value
        place = {w: i for i, w in enumerate(known)}
        edge, is_open = len(sizes) - 1, of[:-1] == len(sizes) - 2
        within = np.log10(np.maximum(sizes, 1))
        base_log = np.append(np.log10(frequency + 1), 0.0)  # the last place is for words to be joined
        word_log = np.append(np.log10(np.where(is_open, frequency - DISCOUNT, frequency)), 0.0)

        def score(batch: list) -> dict:
            out: dict[str, list] = {f.name: [] for f in SCORED}
            for text in batch:
                words = (text or b"").lower().split()
                places = _places(words, place)
                path = np.concatenate([[edge], of[places], [edge]])
                rare = Counter(words[i] for i in np.flatnonzero(places < 0).tolist())
                out["n_tokens"].append(len(words) + 1)
                out["n_known"].append(int((places >= 0).sum()) + (texts > 0))
                out["base"].append(float(base_log[places].sum() + np.log10(texts + 1)))
                out["score"].append(float(follow[path[:-1], path[1:]].sum() + word_log[places].sum() - within[path[1:-1]].sum()))
                out["rare"].append([{"word": w, "n": n} for w, n in rare.items()])
            return out

        return score

    numbered = docs.select(F.col(key).alias("key"), "text").withColumn("row_no", F.monotonically_increasing_id())
    scored = keep(map_texts(numbered, ["key", "row_no"], SCORED, work), "scores")
    rare = scored.select("row_no", F.explode("rare").alias("r")).select("row_no", F.col("r.word").alias("rare_word"), "r.n")
    seen = rare.join(model.counts, F.col("rare_word") == F.col("word"), "left").withColumn("c", F.coalesce("count", F.lit(0)))
    more = seen.groupBy(F.col("row_no").alias("rare_row")).agg(
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more_base"),
        F.sum(F.col("n") * F.log10(F.greatest("c", F.lit(1)) - DISCOUNT)).alias("more_score"),
    )
    spread = F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.types + 1)))
    return scored.join(more, F.col("row_no") == F.col("rare_row"), "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - spread).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )

"""A trie of all conversations: every distinct beginning of a conversation is a node.

Conversations are reduced to one digest a turn, and those with the same turns are counted
once. The rest is sorted by turns and cut into shards of about ``SHARD_TURNS`` turns, so a
beginning that very many conversations share is spread over many shards. One task packs a
shard into a double-array trie: turns get dense numbers, and the child of node ``s`` by turn
``c`` is at ``BASE[s] + c``, where ``CHECK`` names ``s``. Walking the conversations through
the arrays gives each node its members, and one pass from the leaves up its subtree.

Only beginnings that the first or last conversation of a shard shares with the neighbouring
shard can lie in several of them. Their figures are merged afterwards: they are as many as
neighbouring shards have turns in common, whatever the number of conversations.

Turns are ordered by their number, NULL first, then by role and text; a NULL role or text
is empty, and repeated turns count each time. A conversation takes 24 bytes a turn in the
task that holds it.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import keep

SHARD_TURNS = 200_000
#: Ids in one piece of a list of members.
PIECE = 10_000

ENDS_OF_NONE = hashlib.sha256(b"").hexdigest()

SHARD_NODES = T.StructType(
    [T.StructField("node", T.BinaryType()), T.StructField("parent", T.BinaryType()), T.StructField("ends", T.StringType())]
    + [
        T.StructField(name, T.LongType())
        for name in ("depth", "conv_id", "n_convs", "size", "parent_conv_id", "n_children", "n_leaves", "saved_tokens")
    ]
)


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each a digest and its text's code points.

    Texts are shuffled once and only those of one turn number are held together.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length("t.role").cast("string"), F.lit(":"), F.col("t.role"), F.col("t.text")).cast("binary")))
    same_number = (
        conversations.groupBy("conv_id", "turn")
        .agg(F.sort_array(F.collect_list(F.struct(role.alias("role"), text.alias("text")))).alias("t"))
        .select("conv_id", "turn", F.posexplode("t").alias("place", "t"))
        .select("conv_id", "turn", "place", digest.alias("digest"), F.char_length("t.text").alias("size"))
    )
    in_order = F.sort_array(F.collect_list(F.struct("turn", "place", "digest", "size")))
    return same_number.groupBy("conv_id").agg(in_order.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["size"])).alias("turns")
    )


def _member_digests(members: DataFrame) -> DataFrame:
    """Per ``key`` the number of its ``conv_id``, the smallest, and the SHA-256 of all in order.

    Ids are sorted over many tasks, which join them to pieces; only the pieces of a key
    come together, one after the other, since a digest reads its input in order.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[int] = []
        of, done = None, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = (pa.binary(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["key", "low", "n", "ids"])

        for batch in batches:
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held and (key != of or len(held) == PIECE):
                    done.append((of, held[0], len(held), ",".join(map(str, held))))
                    held = []
                of = key
                held.append(conv_id)
            if done:
                yield batch_of(done)
                done = []
        if held:
            yield batch_of([(of, held[0], len(held), ",".join(map(str, held)))])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, low, n, running = None, 0, 0, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["key"] != of:
                    if running:
                        done.append((of, low, n, running.hexdigest()))
                    of, low, n, running = row["key"], row["low"], 0, hashlib.sha256()
                elif n:
                    running.update(b",")
                running.update(row["ids"].encode())
                n += row["n"]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["key", "low", "n", "ends"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (of, low, n, running.hexdigest())], ["key", "low", "n", "ends"])

    sorted_ids = members.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    cut = sorted_ids.mapInArrow(pieces, "key binary, low bigint, n bigint, ids string")
    return cut.repartition("key").sortWithinPartitions("key", "low").mapInArrow(digests, "key binary, low bigint, n bigint, ends string")


class DoubleArrayTrie:
    """Sequences of dense numbers in two arrays; node 0 is the root.

    ``sequences`` are sorted by their first difference and distinct. ``order`` lists the
    nodes with every parent before its children.
    """

    def __init__(self, sequences: list[list[int]]):
        self.base = array("q", [0])
        self.check = array("q", [0])
        self._taken = bytearray(b"\x01")
        self._free = 1
        self.order = [0]
        waiting = [(0, 0, 0, len(sequences))]
        while waiting:
            node, depth, start, end = waiting.pop()
            if start < end and len(sequences[start]) == depth:
                start += 1  # the sequence that ends here sorts first
            if start == end:
                continue
            children = []  # number, first and last sequence
            for i in range(start, end):
                number = sequences[i][depth]
                if not children or children[-1][0] != number:
                    children.append([number, i, i])
                children[-1][2] = i + 1
            base = self.base[node] = self._room([c[0] for c in children])
            for number, first, last in children:
                child = base + number
                self.check[child] = node
                self._taken[child] = 1
                self.order.append(child)
                waiting.append((child, depth + 1, first, last))

    def _room(self, numbers: list[int]) -> int:
        """A base that puts all children on free places."""
        low, high = min(numbers), max(numbers)
        self._free = place = self._next_free(self._free)
        for _ in range(20):
            base = place - low
            if all(base + n >= len(self._taken) or not self._taken[base + n] for n in numbers):
                break
            place = self._next_free(place + 1)
        else:
            base = len(self._taken) - low
        missing = base + high + 1 - len(self._taken)
        if missing > 0:
            self._taken.extend(bytes(missing))
            self.base.extend([0] * missing)
            self.check.extend([-1] * missing)
        return base

    def _next_free(self, place: int) -> int:
        found = self._taken.find(b"\x00", place)
        return found if found >= 0 else max(place, len(self._taken))

    def path(self, sequence: list[int]) -> Iterator[int]:
        """The nodes of a sequence, from the root to its end."""
        node = 0
        yield node
        for number in sequence:
            child = self.base[node] + number
            if not 0 < child < len(self.check) or self.check[child] != node:
                raise KeyError(number)
            node = child
            yield node


def _prefix_keys(turns: list[bytes]) -> Iterator[bytes]:
    """A digest of each beginning, from the empty one on."""
    running = hashlib.md5()
    yield running.digest()
    for turn in turns:
        running.update(turn)
        yield running.digest()


def shard_nodes(rows: list[dict]) -> dict[str, list]:
    """The nodes of one shard, as columns of ``SHARD_NODES``.

    ``rows`` are distinct conversations with their ``turns``, members ``n`` and ``low``, and
    ``ends``; ``with_last`` and ``with_next`` count the turns that the shard's first and last
    conversation share with the neighbouring shards. Nodes that may be in several shards have
    a key ``node``, and their figures leave out others of that kind; a node below such a one
    has its key as ``parent``.
    """
    rows.sort(key=lambda r: [t["digest"] for t in r["turns"]])
    numbers: dict[bytes, int] = {}
    going, depth = [r["turns"] for r in rows if r["turns"]], 0
    while going:  # siblings get numbers close together
        for turns in going:
            numbers.setdefault(turns[depth]["digest"], len(numbers))
        depth += 1
        going = [turns for turns in going if len(turns) > depth]
    sequences = [[numbers[t["digest"]] for t in row["turns"]] for row in rows]
    trie = DoubleArrayTrie(sequences)

    size = len(trie.check)
    members, sizes, depths = (array("q", bytes(8 * size)) for _ in range(3))
    low: list[int | None] = [None] * size
    ends: dict[int, str] = {}
    for row, sequence in zip(rows, sequences, strict=True):
        for depth, node in enumerate(trie.path(sequence)):
            members[node] += row["n"]
            if low[node] is None or row["low"] < low[node]:
                low[node] = row["low"]
            if depth:
                depths[node], sizes[node] = depth, row["turns"][depth - 1]["size"]
        ends[node] = row["ends"]

    shared: dict[int, bytes] = {}
    for row, sequence, common in ((rows[0], sequences[0], rows[0]["with_last"]), (rows[-1], sequences[-1], rows[0]["with_next"])):
        keys = _prefix_keys([t["digest"] for t in row["turns"][:common]])
        shared.update(zip(trie.path(sequence[:common]), keys, strict=True))

    children, leaves, saved = (array("q", bytes(8 * size)) for _ in range(3))
    for node in reversed(trie.order):
        if node in shared:
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * sizes[node]
        parent = trie.check[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]

    nodes = trie.order
    above = [trie.check[node] if node else None for node in nodes]
    return {
        "node": [shared.get(node) for node in nodes],
        "parent": [shared.get(parent) for parent in above],
        "depth": [depths[node] for node in nodes],
        "conv_id": [low[node] for node in nodes],
        "n_convs": [members[node] for node in nodes],
        "size": [sizes[node] for node in nodes],
        "ends": [ends.get(node) for node in nodes],
        "parent_conv_id": [None if parent is None or parent in shared else low[parent] for parent in above],
        "n_children": [children[node] for node in nodes],
        "n_leaves": [leaves[node] for node in nodes],
        "saved_tokens": [saved[node] for node in nodes],
    }


def _merge_subtrees(shared: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the nodes that several shards know, from the deepest to the root."""
    batches = [*shared]
    rows = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(rows.values(), key=lambda r: -r["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
        parent = rows.get(row["parent"])
        row["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    if rows:
        yield pa.RecordBatch.from_pylist([*rows.values()], batches[0].schema)


def _common(one: Column, other: Column) -> Column:
    """The number of turns with which both begin; 0 where there is no other."""
    same = F.zip_with(one, other, lambda a, b: a["digest"].eqNullSafe(b["digest"]))
    first_other = F.array_position(same, F.lit(False))
    return F.when(other.isNull(), 0).when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("int")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over ``conv_id``, ``turn``, ``role`` and ``text``.

    See ``turns_trie`` for the result.
    """
    return turns_trie(turn_digests(conversations))


def turns_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over conversations given by ``conv_id`` and ``turns``.

    A node's members are the conversations that begin with it: ``conv_id`` is the smallest
    and ``n_convs`` their number; ``ends`` is the SHA-256 of the ids, in order and joined by
    commas, of those that end there. ``n_leaves`` counts the childless nodes of its subtree,
    and ``saved_tokens`` the code points that need not be stored again there. No conversation,
    no node.
    """
    keyed = conversations.select("conv_id", "turns", F.unhex(F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ",").cast("binary"))).alias("key"))
    keyed = keep(keyed, "conversation-turns")
    ends = _member_digests(keyed).withColumnRenamed("key", "of")
    distinct = keyed.join(ends, (F.col("conv_id") == F.col("low")) & (F.col("key") == F.col("of"))).select("turns", "low", "n", "ends")
    turns = keyed.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    sorted_turns = distinct.repartitionByRange(turns // SHARD_TURNS + 1, "turns").withColumn("shard", F.spark_partition_id())
    shards = keep(sorted_turns, "conversation-shards")

    edges = shards.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("final"))
    in_order = Window.orderBy("shard")  # one row a shard
    edges = edges.select(
        "shard",
        _common(F.col("first"), F.lag("final").over(in_order)).alias("with_last"),
        _common(F.col("final"), F.lead("first").over(in_order)).alias("with_next"),
    )

    def build(shard: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_schema

        return pa.table(shard_nodes(shard.to_pylist()), schema=to_arrow_schema(SHARD_NODES))

    nodes = keep(shards.join(F.broadcast(edges), "shard").groupBy("shard").applyInArrow(build, SHARD_NODES), "trie-nodes")
    totals = {"depth": F.max, "conv_id": F.min, "n_convs": F.sum, "size": F.max, "ends": F.max, "parent_conv_id": F.max, "n_children": F.sum, "n_leaves": F.sum, "saved_tokens": F.sum}
    shared = nodes.where(F.col("node").isNotNull()).groupBy("node", "parent").agg(*[f(c).alias(c) for c, f in totals.items()])
    upper = keep(shared.repartition(1).mapInArrow(_merge_subtrees, shared.schema), "trie-top")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(ENDS_OF_NONE)).alias("ends")]
    tops = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv_id"))
    lower = nodes.where(F.col("node").isNull()).join(F.broadcast(tops), "parent", "left")
    lower = lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    return lower.select(*columns).unionByName(upper.select(*columns))

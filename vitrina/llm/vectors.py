"""Near-duplicate embeddings by cosine, found in a navigable graph for each shard.

All vectors search every shard in blocks, so a task holds one shard and one block. A shard is
copied for each block and a block for each shard, so both are as large as a task can hold. Each
search is audited on noisy copies of the shard's members and on some vectors of the block:
it must find nearly all of the links that a comparison with the whole shard finds, or its
beam widens. Every link is judged in double precision.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .graphs import Graph
from .store import keep

#: Vectors in a shard and in the smallest block of queries, about.
SHARD = 65_536
BLOCK = 8_192
#: Blocks grow up to so many numbers once there are so many tasks.
BLOCK_NUMBERS = 1 << 22
TASKS = 64
#: So many noisy copies and as many real vectors test a search, which must find this share of their links.
AUDITED = 200
RECALL = 0.99
BEAMS = (32, 64, 128, 256)
#: A search may miss parts of a dense group, so queries with so many links are compared with the whole shard.
DENSE = 12


def noisy_copies(members, count: int, least: float):
    """Unit vectors with a cosine between ``least`` and 1 to randomly chosen members."""
    import numpy as np

    random = np.random.default_rng(0)
    chosen = members[random.integers(0, len(members), count)]
    away = random.standard_normal(chosen.shape)
    away -= np.einsum("ij,ij->i", away, chosen)[:, None] * chosen
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    near = random.uniform(least, 1, (count, 1))
    return near * chosen + np.sqrt(1 - near**2) * away


def near_members(graph: Graph, members, queries, own, least: float):
    """Pairs of query and member places with a cosine of ``least`` or more.

    ``members`` are the graph's vectors in double precision, in which every pair is judged.
    ``own`` is each query's own place among the members, or -1; it is no link. Yields the
    pairs for a few hundred queries at a time. If not even the widest beam passes the
    audit, every query is compared with the whole shard.
    """
    import numpy as np

    def linked(vectors, query, member):
        near = np.einsum("ij,ij->i", members[member], vectors[query]) >= least
        return query[near], member[near]

    def compare_all(vectors):
        query, member = np.nonzero(vectors.astype(np.float32) @ graph.vectors.T >= least - 1e-3)  # single precision errs by less
        parts = [linked(vectors, query[at : at + 100_000], member[at : at + 100_000]) for at in range(0, max(len(query), 1), 100_000)]
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def search(vectors, beam: int):
        near, _ = graph.search(vectors.astype(np.float32), beam)
        return linked(vectors, np.repeat(np.arange(len(vectors)), near.shape[1]), near.ravel())

    # noisy copies have links however rare links are; real vectors stand for groups as they are
    tests = np.concatenate([noisy_copies(members, AUDITED, least), queries[np.random.default_rng(1).permutation(len(queries))[:AUDITED]]])
    links = np.bincount(compare_all(tests)[0], minlength=len(tests))

    def complete(beam: int) -> bool:
        found = np.concatenate([np.bincount(search(some, beam)[0], minlength=len(some)) for some in np.array_split(tests, 2)])
        share = np.where(found >= DENSE, 1.0, found / np.maximum(links, 1))  # dense ones are compared with the whole shard
        return all(part[there > 0].mean() >= RECALL for part, there in ((share[:AUDITED], links[:AUDITED]), (share, links)) if there.any())

    beam = next((b for b in BEAMS if complete(b)), None)
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256]
        if beam is None:
            query, member = compare_all(some)
        else:
            query, member = search(some, beam)
            dense = np.flatnonzero(np.bincount(query, minlength=len(some)) >= DENSE)
            if len(dense):
                sparse = ~np.isin(query, dense)
                whole = compare_all(some[dense])
                query, member = np.concatenate([query[sparse], dense[whole[0]]]), np.concatenate([member[sparse], whole[1]])
        query = query + at
        other = own[query] != member
        yield query[other], member[other]


def _join(roots, a, b) -> None:
    """Unite the groups of ``a`` and ``b`` in an array of each place's group."""
    import numpy as np

    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def split(count: int, length: int, shard: int = SHARD, block: int = BLOCK) -> tuple[int, int]:
    """Numbers of shards and of blocks for ``count`` vectors of ``length`` numbers."""
    shards = -(-count // shard)
    largest = max(block, min(shard, BLOCK_NUMBERS // length))
    return shards, max(-(-count // largest), min(-(-count // block), -(-TASKS // shards)))


def link_vectors(vectors: DataFrame, least: float = 0.9, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``vectors`` has a unique ``vec_id`` and an array ``embedding``. Two are linked at a
    cosine of ``least`` or more. NULL, empty and zero vectors, and those that hold NULL or
    non-finite numbers, link with nothing and are kept. Of each component the row with
    the smallest id is kept. Vectors of different lengths are never linked.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    norm = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x * x))
    usable = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", numbers.alias("numbers")).withColumn("norm", norm)
    unit = keep(usable.where("norm > 0").select("vec_id", F.transform("numbers", lambda x: x / F.col("norm")).alias("unit")), "units")

    sizes = unit.groupBy(F.size("unit").alias("length")).count().collect()  # one row for each vector length
    results = []
    for length, count in sorted(map(tuple, sizes)):
        shards, blocks = split(count, length, shard, block)
        same = unit.where(F.size("unit") == length)
        order = F.xxhash64("vec_id")
        members = same.withColumn("shard", F.pmod(order, F.lit(shards)).cast("int")).withColumn("order", order)
        graphs = keep(members.groupBy("shard").applyInPandas(_build, GRAPH_ROWS), "graphs")
        asked = same.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
        searched = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        asking = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

        def query(graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            return _query(graph, queries, least)

        pairs = searched.repartition(shards * blocks, "shard", "block").groupBy("shard", "block").cogroup(asking.groupBy("shard", "block"))
        results.append(keep(pairs.applyInPandas(query, "vec_id bigint, n_links bigint, linked_id bigint"), "vector-links"))
    ids = vectors.select("vec_id")
    if not results:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    roots = components(found.where("linked_id is not null").select(F.col("vec_id").alias("a"), F.col("linked_id").alias("b")))
    counts = found.groupBy(F.col("vec_id").alias("counted")).agg(F.sum("n_links").alias("n")).where("n > 0")
    root = F.coalesce("root", "vec_id")
    joined = ids.join(counts, F.col("vec_id") == F.col("counted"), "left").join(roots, F.col("vec_id") == F.col("node"), "left")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), root.alias("component_id"), (root == F.col("vec_id")).alias("kept"))


GRAPH_ROWS = "shard int, place int, vec_id bigint, unit array<double>, layers array<array<int>>"


def _build(members: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard as rows: each vector with its links in the layers that have it."""
    import numpy as np
    import pandas as pd

    members = members.sort_values(["order", "vec_id"])
    graph = Graph(np.stack(members["unit"].to_numpy()).astype(np.float32))
    layers = [[layer[i].astype(np.int32) for layer in graph.layers if i < len(layer)] for i in range(len(members))]
    return pd.DataFrame({"shard": members["shard"], "place": np.arange(len(members)), "vec_id": members["vec_id"], "unit": members["unit"], "layers": layers})


def _query(rows: pd.DataFrame, queries: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of a block's vectors with a shard: their number, and one link to each group's first.

    The links of a block can be as many as the pairs in it, so what leaves the task is
    their count and, for each vector in a group of links, one member to reach it by.
    """
    import numpy as np
    import pandas as pd

    if rows.empty or queries.empty:
        return pd.DataFrame({"vec_id": [], "n_links": [], "linked_id": []})
    rows = rows.sort_values("place")
    depth = rows["layers"].map(len).to_numpy()
    layers = [np.stack([np.asarray(own[k - most]) for own in rows["layers"][depth >= most - k]]).astype(np.int64) for most in [depth.max()] for k in range(most)]
    members = np.stack(rows["unit"].to_numpy())
    graph = Graph(members.astype(np.float32), layers)
    ids, asked = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    every = np.unique(np.concatenate([ids, asked]))
    member_place, query_place = np.searchsorted(every, ids), np.searchsorted(every, asked)
    counts, roots = np.zeros(len(asked), np.int64), np.arange(len(every))
    own = pd.Series(np.arange(len(ids)), ids).reindex(asked, fill_value=-1).to_numpy()
    for query, member in near_members(graph, members, np.stack(queries["unit"].to_numpy()), own, least):
        counts += np.bincount(query, minlength=len(asked))
        _join(roots, query_place[query], member_place[member])
    moved = np.flatnonzero(roots != np.arange(len(every)))
    links = pd.DataFrame({"vec_id": every[moved], "n_links": 0, "linked_id": every[roots[moved]]})
    return pd.concat([pd.DataFrame({"vec_id": asked, "n_links": counts, "linked_id": None}), links]).astype({"linked_id": "Int64"})

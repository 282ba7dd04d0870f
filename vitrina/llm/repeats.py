"""Periodic runs of words, found through string synchronising sets.

A run is a stretch of words in which words ``q`` apart are identical, at least two
periods long, that no neighbouring word extends; ``q`` is its smallest period. All runs
of a text are found, whatever their length and period:

* periods up to ``SMALL`` are read off directly, by comparing the text with itself;
* longer ones are sought at dyadic scales ``t``. The synchronising set of a scale holds
  the positions whose window of ``t`` words has the smallest hash near it, so equal
  contexts of ``2t`` words are chosen alike wherever they stand. Two chosen positions with
  equal contexts propose their distance as a period;
* stretches with a period of at most ``t / 3`` have no place in the set. They are known
  from the smaller scales, and where one ends, its own content proposes the periods with
  which it can start again;
* every proposal is extended to both sides as far as the words agree, and is a run if
  that makes two periods.

Many texts are searched at once as one row of numbers with a different number between any
two, so memory is about 8 bytes for each word and scale of a batch of ``BATCH`` words or of
the longest text. Hashes have 64 bits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .textrows import map_texts

#: Longest period that is read off directly; scales start where it ends.
SMALL = 10
FIRST_SCALE = 4
#: Words that are searched at once, if no single text is longer.
BATCH = 200_000

MIX = np.uint64(0x9E3779B97F4A7C15)
NOWHERE = np.uint64(2**64 - 1)

Runs = np.ndarray  # rows of start, end, period


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _window_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, the hash of that many words from each position.

    A window that leaves the row is unlike every other.
    """
    n = len(words)
    levels = [_mixed(words.astype(np.uint64) + MIX)]
    while 2 ** len(levels) <= longest:
        half = 2 ** (len(levels) - 1)
        last = levels[-1]
        after = np.arange(n, dtype=np.uint64) * MIX + np.uint64(len(levels))
        after[: n - half] = last[half:]
        levels.append(_mixed(last * np.uint64(3) + after))
    return levels


def _smallest_near(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by the first one's position."""
    n = len(values)
    padded = np.full(-(-n // width) * width + width, NOWHERE)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def _distinct(runs: Runs) -> Runs:
    """One row a stretch, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _small_periods(words: np.ndarray) -> Iterator[Runs]:
    for q in range(1, min(SMALL, len(words) // 2) + 1):
        equal = np.zeros(len(words) - q + 2, np.int8)
        equal[1:-1] = words[q:] == words[:-q]
        turns = np.flatnonzero(np.diff(equal))
        starts, ends = turns[::2], turns[1::2] + q
        found = ends - starts >= 2 * q
        yield np.column_stack([starts[found], ends[found], np.full(found.sum(), q)])


def _extended(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> Runs:
    """The runs that pairs of positions with equal contexts belong to."""
    n = len(levels[0])
    after, before = np.zeros_like(left), np.zeros_like(left)
    for k in range(len(levels) - 1, -1, -1):
        size, hashes = 2**k, levels[k]
        a, b = np.minimum(left + after, n - 1), np.minimum(right + after, n - 1)
        after += np.where((hashes[a] == hashes[b]) & (right + after < n), size, 0)
        a, b = left - before - size, right - before - size
        before += np.where((a >= 0) & (hashes[np.maximum(a, 0)] == hashes[np.maximum(b, 0)]), size, 0)
    period = right - left
    found = before + after >= period
    return np.column_stack([left - before, right + after, period])[found]


def _equal_contexts(levels: list[np.ndarray], scale: int, runs: Runs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of synchronising positions whose contexts of twice the scale are equal."""
    level = scale.bit_length() - 1
    hashes = levels[level].copy()
    periodic = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, periodic[:, 0], 1)
    np.add.at(steps, periodic[:, 1] - scale + 1, -1)
    hashes[np.cumsum(steps[:-1]) > 0] = NOWHERE
    low = _smallest_near(hashes, scale + 1)
    at_end = np.full(len(hashes), NOWHERE)
    at_end[:-scale] = hashes[scale:]
    chosen = np.flatnonzero((low != NOWHERE) & ((low == hashes) | (low == at_end)))

    contexts = levels[level + 1][chosen]
    order = np.argsort(contexts, kind="stable")
    chosen, contexts = chosen[order], contexts[order]
    apart = 1
    alive = np.arange(len(chosen) - 1)
    while len(alive):  # equal contexts are more than a third of the scale apart
        near = (contexts[alive] == contexts[alive + apart]) & (chosen[alive + apart] - chosen[alive] < 6 * scale)
        alive = alive[near]
        left, right = chosen[alive], chosen[alive + apart]
        wide = right - left >= 3 * scale - 1
        yield left[wide], right[wide]
        apart += 1
        alive = alive[alive + apart < len(chosen)]


def _restarts(levels: list[np.ndarray], scale: int, runs: Runs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a highly periodic stretch's end and the places in it that continue alike."""
    hashes = levels[scale.bit_length() - 1]
    shortest = 3 * scale - 1
    for start, end, q in runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= shortest)].tolist():
        if end >= len(hashes):
            continue
        nearest = end - shortest
        turn = np.flatnonzero(hashes[max(start, nearest - q + 1) : nearest + 1] == hashes[end])
        for first in turn[-1:] + max(start, nearest - q + 1):
            places = np.arange(first, max(start, end - 6 * scale) - 1, -q)
            yield places, np.full(len(places), end)


def find_runs(words: np.ndarray, longest: int | None = None) -> Runs:
    """All runs of a row of numbers, as rows of start, end and smallest period.

    ``longest`` is the length of the longest text in the row, if it holds several.
    """
    longest = len(words) if longest is None else longest
    runs = _distinct(np.concatenate([np.empty((0, 3), np.int64), *_small_periods(words)]))
    if longest <= 2 * SMALL:
        return runs
    levels = _window_hashes(words, longest)
    scale = FIRST_SCALE
    while 2 * (3 * scale - 1) <= longest:
        pairs = [*_equal_contexts(levels, scale, runs), *_restarts(levels, scale, runs)]
        left, right = (np.concatenate([p[side] for p in pairs] or [np.empty(0, np.int64)]) for side in (0, 1))
        if len(left):
            runs = _distinct(np.concatenate([runs, _extended(levels, left, right)]))
        scale *= 2
    return runs


def _split_batches(texts: list[list[bytes]]) -> Iterator[list[int]]:
    """Places of the texts to search together: texts of like length, up to ``BATCH`` words."""
    held, words = [], 0
    for place in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if held and words + len(texts[place]) > BATCH:
            yield held
            held, words = [], 0
        held.append(place)
        words += len(texts[place]) + 1
    if held:
        yield held


def find_repeats(texts: list[list[bytes]], shortest: int) -> tuple[list[list[dict]], list[bytes]]:
    """Each text's runs of at least ``shortest`` words, and the text without what they repeat."""
    all_runs: list[list[dict]] = [[] for _ in texts]
    collapsed = [b""] * len(texts)
    for batch in _split_batches(texts):
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        borders = np.cumsum([0] + [len(texts[place]) + 1 for place in batch])
        row = np.empty(borders[-1], np.int64)
        for i, place in enumerate(batch):
            row[borders[i] : borders[i + 1] - 1] = np.fromiter(map(numbers.__getitem__, texts[place]), np.int64, len(texts[place]))
            row[borders[i + 1] - 1] = -1 - i
        runs = find_runs(row, len(texts[batch[-1]]))
        runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        steps = np.zeros(len(row) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 1], -1)
        kept = np.cumsum(steps) == 0
        firsts = np.searchsorted(runs[:, 0], borders)
        for i, place in enumerate(batch):
            own = runs[firsts[i] : firsts[i + 1]]
            words = texts[place]
            if len(own):
                words = [words[w] for w in np.flatnonzero(kept[borders[i] : borders[i + 1] - 1])]
                all_runs[place] = [{"start": s - borders[i], "length": e - s, "period": q} for s, e, q in own.tolist()]
            collapsed[place] = b" ".join(words)
    return all_runs, collapsed


def collapse_repeats(docs: DataFrame, carried: list[str], shortest: int = 12, text: str = "text") -> DataFrame:
    """The columns ``carried`` of every text, its ``runs`` and its ``collapsed`` text.

    Words are what stands between ASCII white space. ``runs`` are those of at least
    ``shortest`` words, by start and then period; ``collapsed`` keeps the first period of
    each and all words outside them, joined by one space. NULL has neither runs nor words.
    """

    def work() -> Callable[[list], dict]:
        def apply(values: list) -> dict:
            runs, collapsed = find_repeats([v.split() if v else [] for v in values], shortest)
            return {"runs": runs, "collapsed": collapsed}

        return apply

    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    added = T.StructType([T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    return map_texts(docs, carried, added, work, text)

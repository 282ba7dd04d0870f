"""Benchmark decontamination with a suffix automaton of the test items.

The words of all test items form one automaton whose states stand for the runs of words
that occur in them. Each document is read once, word by word; the automaton keeps the
longest run that ends at the current word and also occurs in some item. Where it is as
long as the window, the words under it are leaked.
"""

from __future__ import annotations

import pickle

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import keep
from .textrows import map_texts

WINDOW = 10
#: Words held by one automaton, about 100 MB in a Python worker; more test items need more automata.
MOST_WORDS = 300_000
#: Digits, letters A-Z in lower case and everything beyond ASCII are parts of words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of all items, with the items of each state."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: dict[int, dict[int, set[str]]] = {}
        texts: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            codes = tuple(self.number.setdefault(w, len(self.number)) for w in words_of(text))
            if codes:
                texts.setdefault(codes, set()).add(item)
        for codes in texts:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        for codes, ids in texts.items():
            self._mark(codes, ids)
        self.shortest = min((min(len(c), window) for c in texts), default=window)
        # for each state, its suffix that holds the last full window, and the nearest with short items
        self.anchor, self.short = list(range(len(self.link))), [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            if self.length[up] >= window:
                self.anchor[state] = self.anchor[up]
            self.short[state] = state if state in self.whole else self.short[up]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.items.append(set())
        return len(self.length) - 1

    def _split(self, state: int, code: int) -> int:
        """The state reached by ``code`` that stands for runs up to one word longer than ``state``'s."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def _mark(self, codes: tuple[int, ...], ids: set[str]) -> None:
        """Note the items at every state whose runs they hold, as far as a window needs it."""
        state = 0
        for code in codes:
            state = self.next[state][code]
            at = state
            while at > 0 and self.length[at] >= self.window and not ids <= self.items[at]:
                self.items[at] |= ids
                at = self.link[at]
        if len(codes) < self.window:
            self.whole.setdefault(state, {}).setdefault(len(codes), set()).update(ids)

    def find(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Places of the words inside any window of an item, and the items."""
        import numpy as np

        known = np.fromiter((self.number.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], (known >= 0).view(np.int8), [0]])))
        hits: list[int] = []
        found: set[str] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start >= self.shortest:  # runs of words that no item has cannot match
                self._follow(known[start:end].tolist(), start, hits, found)
        return hits, found

    def _follow(self, codes: list[int], offset: int, hits: list[int], found: set[str]) -> None:
        state, matched = 0, 0
        for place, code in enumerate(codes, offset):
            while state and code not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if code in self.next[state]:
                state, matched = self.next[state][code], matched + 1
            covered = 0
            if matched >= self.window:
                covered = self.window  # earlier words were covered when their windows ended
                found |= self.items[self.anchor[state]]
            short = self.short[state]
            while short >= 0:
                for length, ids in self.whole.get(short, {}).items():
                    if length <= matched:
                        covered = max(covered, length)
                        found |= ids
                short = self.short[self.link[short]] if short else -1
            if covered:
                while hits and hits[-1] > place - covered:
                    hits.pop()
                hits.extend(range(place - covered + 1, place + 1))


def _automata(items: DataFrame, window: int, most_words: int) -> list:
    """Broadcast automata that together hold all items, each of about ``most_words`` at most."""
    ids = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text"))
    size = ids.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (4 * most_words)))
    dealt = ids.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    context = items.sparkSession.sparkContext
    automata = []
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).select("item", "text").collect()
        automaton = ItemAutomaton([(r["item"], bytes(r["text"] or b"")) for r in rows], window)
        automata.append(context.broadcast(cloudpickle.dumps(automaton)))
    return automata


FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def _search(numbered: DataFrame, automata: list) -> DataFrame:
    """``n_words``, ``hits`` and ``items`` of all automata together for each ``key`` and ``row_no``.

    With several automata, ``numbered`` must be a stored table, so that each sees the same numbers.
    """
    parts = []
    for automaton in automata:

        def work(automaton=automaton):
            leaks = pickle.loads(automaton.value)

            def apply(texts: list) -> dict:
                split = [words_of(t) if t else [] for t in texts]
                found = [leaks.find(w) for w in split]
                return {"n_words": list(map(len, split)), "hits": [h for h, _ in found], "items": [sorted(i) for _, i in found]}

            return apply

        parts.append(map_texts(numbered, ["key", "row_no"], FOUND, work))
    first, *others = parts
    if not others:
        return first
    more = others[0]
    for part in others[1:]:
        more = more.unionByName(part)
    more = more.where(F.size("hits") > 0).groupBy(F.col("row_no").alias("more_row")).agg(
        F.flatten(F.collect_list("hits")).alias("more_hits"), F.flatten(F.collect_list("items")).alias("more_items")
    )
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    return first.join(more, F.col("row_no") == F.col("more_row"), "left").select(
        "key",
        "row_no",
        "n_words",
        F.array_sort(F.array_union("hits", F.coalesce("more_hits", none[0]))).alias("hits"),
        F.array_sort(F.array_union("items", F.coalesce("more_items", none[1]))).alias("items"),
    )


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", window: int = WINDOW, most_words: int = MOST_WORDS) -> DataFrame:
    """For each document: ``n_words``, the places of leaked words (``hits``) and the ``items``.

    A window is ``window`` consecutive words of an item; an item of fewer words, but not
    none, is one window. Empty and NULL texts have no words. Items without an id report
    the empty string. Documents may share a key; each is returned. A set of items too
    large for one automaton is looked for in parts.
    """
    automata = _automata(items, window, most_words)
    numbered = docs.select(F.col(key).alias("key"), "text").withColumn("row_no", F.monotonically_increasing_id())
    if len(automata) > 1:
        numbered = keep(numbered, "numbered")
    return _search(numbered, automata).select(F.col("key").alias(key), *FOUND.names)


def cut_words(text: bytes, places: list[int]) -> bytes:
    """The text without the stretches from the first to the last of consecutive ``places``."""
    shape = text.translate(WORD_BYTES)
    spans, at = [], 0
    for word in shape.split():
        start = shape.index(word, at)
        at = start + len(word)
        spans.append((start, at))
    kept, end, previous = [], 0, -2
    for place in places:
        if place != previous + 1:
            kept.append(text[end : spans[place][0]])
        end, previous = spans[place][1], place
    return b"".join([*kept, text[end:]])


CLEANED = T.StructType([T.StructField("kept", T.BooleanType()), T.StructField("clean_text", T.StringType()), T.StructField("cut", T.BooleanType())])


def _clean_at_once(packed: DataFrame, automaton, most_coverage: float) -> DataFrame:
    """Cut each text in the task that reads it, which holds all items."""

    def work():
        leaks = pickle.loads(automaton.value)

        def clean(text: bytes | None) -> tuple[bool, bytes | None, bool]:
            words = words_of(text or b"")
            places, _ = leaks.find(words)
            if len(places) > most_coverage * len(words):
                return False, None, True
            changed = bool(places)
            while places:
                text = cut_words(text, places)
                places, _ = leaks.find(words_of(text))
            return True, text, changed

        def apply(texts: list) -> dict:
            kept, cleaned, changed = zip(*map(clean, texts), strict=True) if texts else ((), (), ())
            return {"kept": kept, "clean_text": [None if t is None else t.decode() for t in cleaned], "cut": changed}

        return apply

    return map_texts(packed, ["rest"], CLEANED, work)


def _clean_in_rounds(packed: DataFrame, automata: list, most_coverage: float) -> DataFrame:
    """Cut what all automata find together, and search the changed texts again until none finds any.

    A task holds one automaton at a time. The result is that of one automaton with all items.
    """
    packed = keep(packed.withColumn("row_no", F.monotonically_increasing_id()), "numbered")
    covered = F.size("hits") > most_coverage * F.col("n_words")
    cut = F.udf(lambda text, places: cut_words(text.encode(), places).decode(), "string")
    waiting, rounds = packed.select("row_no", "text"), []
    while True:
        hit = _search(waiting.withColumn("key", F.lit(0)), automata).where(F.size("hits") > 0)
        hit = hit.select(F.col("row_no").alias("hit_row"), "hits", (F.lit(True) if rounds else ~covered).alias("kept"))
        texts = waiting.join(hit, F.col("row_no") == F.col("hit_row"))
        changed = keep(texts.select("row_no", "kept", F.when(F.col("kept"), cut("text", "hits")).alias("text")), "cut")
        if changed.isEmpty():
            break
        rounds.append(changed.withColumn("round", F.lit(len(rounds))))
        waiting = changed.where("kept").select("row_no", "text")
    if not rounds:
        return packed.select("rest", F.lit(True).alias("kept"), F.col("text").alias("clean_text"), F.lit(False).alias("cut"))
    every = rounds[0]
    for more in rounds[1:]:
        every = every.unionByName(more)
    last = every.groupBy(F.col("row_no").alias("cut_row")).agg(F.max_by(F.struct("kept", "text"), "round").alias("last"))
    done = F.col("last").isNotNull()
    return packed.join(last, F.col("row_no") == F.col("cut_row"), "left").select(
        "rest", F.coalesce("last.kept", F.lit(True)).alias("kept"), F.when(done, F.col("last.text")).otherwise(F.col("text")).alias("clean_text"), done.alias("cut")
    )


def remove_leaks(
    docs: DataFrame, items: DataFrame, most_coverage: float = 0.5, window: int = WINDOW, most_words: int = MOST_WORDS
) -> DataFrame:
    """The documents without the passages they share with test items.

    A document of which more than ``most_coverage`` of the words are leaked is dropped.
    From others the leaked spans are cut, until none is left, and ``n_chars`` is brought
    up to date if there is such a column. All other documents and columns stay as they are.
    """
    columns = docs.columns
    rest = [c for c in columns if c != "text"]
    automata = _automata(items, window, most_words)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"), "text")
    found = _clean_in_rounds(packed, automata, most_coverage) if len(automata) > 1 else _clean_at_once(packed, automata[0], most_coverage)
    length = F.when(F.col("cut"), F.length("clean_text")).otherwise(F.col("rest.n_chars")) if "n_chars" in rest else None
    types = dict(docs.dtypes)
    return found.where("kept").select(
        *[
            F.col("clean_text").alias("text") if c == "text" else length.cast(types[c]).alias(c) if c == "n_chars" else F.col(f"rest.`{c}`").alias(c)
            for c in columns
        ]
    )

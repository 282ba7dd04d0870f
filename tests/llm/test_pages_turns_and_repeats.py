"""Page texts, conversation tries and periodic runs, on small input made up for these tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import main_text, repeats, turn_tries

RANDOM = random.Random(11)
LONG = "The harbour was quiet that morning, and the boats lay still while the fog slowly lifted from the water."


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class='has-sidebar'>{body}</body></html>"


@pytest.mark.parametrize(
    "body, want",
    [
        (f"<nav><a href=/>Home</a></nav><article><h1>Fog</h1><p>{LONG}<p>Short.</article><footer>&copy; Us</footer>", f"Fog {LONG} Short."),
        (f"<main><p>A &amp; B</p><div class='ad banner'>{LONG}</div><p>C&#33;</p></main><aside>{LONG}</aside>", "A & B C!"),
        (f"<div id=header>Site</div><div class=top-menu>{LONG}</div><div><h2>Fog</h2><p>{LONG}</p></div><div class=comments><p>{LONG}</p></div>", f"Fog {LONG}"),
        ("<article>one<script>var t='</p>';</script>\n two <b>th</b>ree<br>four<!-- no --><form>Name <input></form></article>", "one two three four"),
        (f"<table><tr><td><a href=1>One</a><td><table><tr><td>{LONG}</table></table><table><tr><td><a href=2>Imprint</a></table>", LONG),
        (f"<section class='related'><article>{LONG}</article></section><article><div class=article-comments>{LONG}</div><p>Own</article>", "Own"),
        ("", ""),
        ("<nav>Home</nav>", ""),
    ],
)
def test_main_text_leaves_the_rest_of_the_page(body, want):
    assert main_text.main_text(page(body)) == want


def test_main_text_of_odd_pages(spark):
    values = [None, "", "no markup at all", "a < b", "<p>cut <a href='x", "<div>" * 5000 + "deep", "&bogus; &lt;"]
    pages = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "page_id long, html string, text string")
    got = main_text.extract_main_texts(pages, ["page_id"]).orderBy("page_id").collect()
    assert [r.text for r in got] == ["", "", "no markup at all", "a < b", "cut", "deep", "&bogus; <"]
    assert all(r.n_chars == len(r.text) for r in got)
    assert main_text.extract_main_texts(pages.limit(0), ["page_id"]).count() == 0


def trie_by_enumeration(rows):
    """Number of members and children, and the members that end there, of every beginning."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv_id in sorted(turns):
        whole = tuple(t[2:] for t in sorted(turns[conv_id]))
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append((conv_id, depth == len(whole)))
    kinds = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i, ended in ids if ended)
        children = sum(1 for other in members if len(other) == len(node) + 1 and other[: len(node)] == node)
        kinds.append((ids[0][0], len(node), len(ids), children, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(kinds)


@pytest.mark.parametrize("shard_turns", [3, 100_000])
def test_trie_equals_enumeration_in_any_number_of_shards(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(turn_tries, "SHARD_TURNS", shard_turns)
    rows = [(c, t, "user", RANDOM.choice("ab")) for c in range(40) for t in range(RANDOM.randint(1, 5))]
    rows += [(c, t, "user", "same") for c in range(100, 130) for t in range(3)]  # many equal conversations
    rows += [(200, None, None, None), (200, 1, "user", "a"), (200, 1, "user", "a"), (201, 7, "", None)]
    rows += [(300, t, "user", "a") for t in range(300)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = turn_tries.conversation_trie(table)
    got = nodes.select("conv_id", "depth", "n_convs", "n_children", "ends").collect()
    assert sorted(map(tuple, got)) == trie_by_enumeration(rows)
    root = nodes.where("depth = 0").first()
    assert root.parent_conv_id is None and root.n_leaves == nodes.where("n_children = 0").count()
    assert turn_tries.conversation_trie(table.limit(0)).count() == 0


def test_double_array_holds_exactly_its_sequences():
    sequences = sorted({tuple(RANDOM.randint(0, 4) for _ in range(RANDOM.randint(0, 6))) for _ in range(300)})
    trie = turn_tries.DoubleArrayTrie([list(s) for s in sequences])
    beginnings = {s[:d] for s in sequences for d in range(len(s) + 1)}
    assert len(trie.order) == len(set(trie.order)) == len(beginnings)
    assert len({[*trie.path(b)][-1] for b in beginnings}) == len(beginnings)
    with pytest.raises(KeyError):
        [*trie.path([0] * 7)]


def runs_by_comparison(words):
    """Every period compared at every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start >= q:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e, q) for (s, e), q in found.items())


def periodic_words():
    """Roots that are themselves periodic, repeated and cut at any place."""
    words = []
    while len(words) < 250:
        root = [RANDOM.randint(0, 2) for _ in range(RANDOM.randint(1, RANDOM.choice([3, 40])))]
        root = root * RANDOM.randint(1, 12) + [RANDOM.randint(0, 2)] * RANDOM.randint(0, 3)
        words += (root * 4)[: RANDOM.randint(1, 3 * len(root))]
    return words


def test_runs_equal_comparison_of_all_periods():
    fibonacci = [0], [0, 1]
    while len(fibonacci[1]) < 300:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    for words in [[], [1], [1] * 50, fibonacci[1], *(periodic_words() for _ in range(150))]:
        assert list(map(tuple, repeats.find_runs(np.array(words, np.int64)).tolist())) == runs_by_comparison(words)


def test_repeats_are_collapsed_to_their_first_period(spark):
    line = " ".join(f"w{i}" for i in range(20))
    texts = ["a b " * 10 + "c", f"x {line}\n{line}\t{line} y", "ha " * 11, None, "", " \t", "word " * 60_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("own"))
    got = repeats.collapse_repeats(docs.drop("runs"), ["doc_id"]).orderBy("doc_id").collect()
    assert [r.collapsed for r in got] == ["a b c", f"x {line} y", " ".join(["ha"] * 11), "", "", "", "word"]
    assert [[tuple(run) for run in r.runs] for r in got] == [[(0, 20, 2)], [(1, 60, 20)], [], [], [], [], [(0, 60_000, 1)]]
    assert repeats.collapse_repeats(docs.limit(0), ["doc_id"]).count() == 0

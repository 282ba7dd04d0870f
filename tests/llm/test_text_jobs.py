"""The text operators on small rows made up for these tests, against brute-force versions."""

import base64
import hashlib
import math
import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from vitrina.llm import archives, class_model, components, disclosure, languages, leaks, mixing, near_texts, sharding, toxicity, vectors

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, part string, row_no string"
RANDOM = random.Random(7)
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "ten", "ur") for b in ("ra", "sto", "vel", "o", "in")]


def sentence(words: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    texts = [sentence(RANDOM.randint(3, 60)) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " extra", None, "", " \t ", "12 34 !!", sentence(30_000)]
    return [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_shards_are_contiguous_and_balanced(spark, docs, rows):
    sized = docs.select("doc_id", sharding.text_bytes("text").alias("size"))
    got = sharding.assign_shards(sized, "doc_id", "size", 4).orderBy("doc_id").collect()
    assert len(got) == len(rows)
    assert [r["shard"] for r in got] == sorted(r["shard"] for r in got)
    for shard in {r["shard"] for r in got}:
        slots = [r["slot"] for r in got if r["shard"] == shard]
        assert slots == list(range(len(slots)))
    whole = sharding.shard_documents(docs, 4)
    assert whole.columns == [*docs.columns, "shard"]
    assert {(r["doc_id"], r["shard"]) for r in whole.collect()} == {(r["doc_id"], r["shard"]) for r in got}
    even = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(5).cast("long").alias("size"))
    assert {r["count"] for r in sharding.assign_shards(even, "doc_id", "size", 8).groupBy("shard").count().collect()} == {125}
    assert sharding.assign_shards(sized.limit(0), "doc_id", "size", 4).count() == 0


def test_targets_fill_up_to_their_limits(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), ("c", 90, 3), (None, 0, 2)], "source string, source_size long, weight int")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources, "weight", 3).collect()}
    assert got == {"a": 30.0, "b": 800.0, "c": 270.0, None: 0.0}


def test_mix_meets_budgets_and_repeats(docs, rows):
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    taken = (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken")
    plan = mixing.plan_mix(sized).select("doc_id", "source", "size", "target", taken)
    first = sorted(map(tuple, plan.collect()), key=lambda r: r[0])
    assert first == sorted(map(tuple, plan.collect()), key=lambda r: r[0]) and len(first) == len(rows)
    assert all(r[4] <= 3 * r[2] for r in first)
    for source in {r[1] for r in first}:
        own = [r for r in first if r[1] == source]
        assert abs(sum(r[4] for r in own) - own[0][3]) <= 1
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert all(copies[r[0]] == r[4] / r[2] for r in first if r[2] and r[4] % r[2] == 0 and r[4] // r[2] == 3)
    assert mixing.plan_mix(sized.limit(0)).count() == 0


def test_components_follow_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, 1000 + i) for i in range(200)]
    got = components.components(spark.createDataFrame([*path, *star, (7, 7), (9, 8), (8, 9)], "a long, b long"))
    roots = {r["node"]: r["root"] for r in got.collect()}
    assert {roots[n] for n in range(101, 161)} == {100} and {roots[1000 + i] for i in range(200)} == {5} and roots[9] == 8


@pytest.mark.parametrize("crowded", [5000, 3])
def test_near_fingerprints_connect_what_is_near(spark, crowded):
    seeds = [RANDOM.getrandbits(64) for _ in range(8)]
    prints = {s ^ sum(1 << b for b in RANDOM.sample(range(64), RANDOM.randint(0, 5))) for s in seeds for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_texts.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4, crowded)
    assert all(((r["a"] ^ r["b"]) & (2**64 - 1)).bit_count() <= 4 for r in links.collect())
    roots = {r["node"]: r["root"] for r in components.components(links).collect()}
    expected = {p: p for p in signed}
    for _ in signed:
        expected = {p: min(expected[q] for q in signed if ((p ^ q) & (2**64 - 1)).bit_count() <= 4) for p in signed}
    assert {p: roots.get(p, p) for p in signed} == expected


@pytest.mark.parametrize("crowded", [5000, 1])
def test_copied_fingerprints_are_never_broadcast(spark, capsys, crowded):
    prints = spark.createDataFrame([(0,), (1,), (3,)], "fingerprint long")
    links = near_texts.near_fingerprints(prints, 4, crowded)
    capsys.readouterr()
    (links if crowded > 1 else near_texts._through_midpoints(prints, 2)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_unrelated_fingerprints_hardly_meet(spark):
    prints = spark.range(200_000).select(F.xxhash64("id").alias("fingerprint"))
    masks = near_texts._cells(4)
    met = sum(prints.groupBy(F.col("fingerprint").bitwiseAND(F.lit(m))).count().agg(F.sum("count") - 1.0 * F.count("*")).first()[0] for m in masks[::7])
    assert met / 200_000 < 0.05


def test_near_text_groups_cover_every_row(docs, rows):
    groups = {r["doc_id"]: r for r in near_texts.near_text_groups(docs).collect()}
    assert len(groups) == len(rows)
    assert {groups[i]["component_id"] for i in (0, 60, 61, 62, 63, 64)} == {0}
    assert {groups[i]["fingerprint"] for i in (66, 67, 68)} == {0}
    assert {groups[i]["component_id"] for i in (66, 67, 68)} == {66}


def leaked_by_hand(words, items, window):
    hits, found = set(), set()
    for item, text in items:
        own = leaks.words_of(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hits.update(range(j, j + size))
                    found.add(item)
    return sorted(hits), found


def test_automaton_finds_all_windows():
    for _ in range(400):
        items = [(str(i), " ".join(RANDOM.choices("abc", k=RANDOM.randint(0, 9))).encode()) for i in range(4)]
        words = [w.encode() for w in RANDOM.choices("abcz", k=25)]
        assert leaks.ItemAutomaton(items, 3).find(words) == leaked_by_hand(words, items, 3)


@pytest.mark.parametrize("most_words", [leaks.MOST_WORDS, 20])
def test_leaks_are_found_and_cut(spark, most_words):
    passage = " ".join(f"item{i}" for i in range(14))
    items = spark.createDataFrame([(1, passage), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    clean = " ".join(f"clean{i}" for i in range(40))
    texts = [f"{clean}. {passage.upper()}! {clean}", clean, passage, None, "", f"{clean} short, item"]
    docs = spark.createDataFrame([(i, t, len(t or ""), "k") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, hits string")
    found = {r["doc_id"]: r for r in leaks.find_leaks(docs, items, most_words=most_words).collect()}
    assert [len(found[i]["hits"]) for i in range(6)] == [14, 0, 14, 0, 0, 2]
    assert [found[i]["items"] for i in (0, 1, 5)] == [["1"], [], ["2"]]
    same_key = docs.where("doc_id in (2, 3, 5)").withColumn("doc_id", F.lit(None).cast("long"))
    apart = leaks.find_leaks(same_key, items, most_words=most_words).collect()
    assert sorted((r["n_words"], len(r["hits"])) for r in apart) == [(0, 0), (14, 14), (42, 2)]
    kept = {r["doc_id"]: r for r in leaks.remove_leaks(docs, items, most_words=most_words).collect()}
    assert set(kept) == {0, 1, 3, 4, 5} and kept[1]["text"] == clean and kept[3]["text"] is None
    assert kept[0]["text"] == f"{clean}. ! {clean}" and kept[0]["n_chars"] == len(kept[0]["text"]) and kept[0]["hits"] == "k"


def test_cuts_do_not_depend_on_the_number_of_automata(spark):
    a, b = ([f"{name}{i}" for i in range(12)] for name in "ab")
    overlapping = a[:4] + b
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([a, b, a[8:] + b[:8]])], "item_id long, text string")
    clean = [f"clean{i}" for i in range(40)]
    texts = [a + b + clean[:16], a + b[8:] + clean, clean[:20] + a + b + clean[20:], a[:6] + b + a[6:] + clean, overlapping + clean, clean]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    one, many = ({r["doc_id"]: r["text"].split() for r in leaks.remove_leaks(docs, items, most_words=n).collect()} for n in (leaks.MOST_WORDS, 3))
    assert one == many and set(many) == {1, 2, 3, 4, 5}
    assert many[2] == many[3] == many[5] == clean


def test_languages_are_told_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = languages.train_languages(docs.where(~held_out))
    found = languages.predict_languages(docs.where(held_out), model, ["lang"])
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string").withColumn("doc_id", F.lit(1))
    assert {tuple(r) for r in languages.predict_languages(odd, model, ["doc_id"]).collect()} == {(1, "und", 0.0)}
    empty = languages.train_languages(docs.limit(0))
    assert languages.predict_languages(odd, empty, ["doc_id"]).count() == 3


def test_texts_without_any_known_language_are_kept(spark):
    texts = ["some words", "слова", None, "", "12 !?"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = languages.keep_identified(docs, languages.train_languages(docs))
    assert sorted(map(tuple, kept.collect())) == [(0, "some words", None), (1, "слова", None)]


def test_toxic_texts_score_high(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels.where("doc_id % 3 != 1"))
    scored = toxicity.score_toxicity(docs, model, ["doc_id"]).join(labels.where("doc_id % 3 = 1"), "doc_id")
    caught, toxic, wrong, clean = scored.agg(
        F.sum(F.expr("int(toxic = 1 and score >= 0.7)")), F.sum("toxic"), F.sum(F.expr("int(toxic = 0 and score >= 0.7)")), F.sum(1 - F.col("toxic"))
    ).first()
    assert caught >= 0.7 * toxic and wrong <= 0.01 * clean
    assert toxicity.train_toxicity(docs.limit(0), labels)[1] < 0


def test_personal_data_and_revealing_terms(spark):
    # made-up addresses and numbers; 4111 1111 1111 1111 is a well-known test card number
    text = "mail a.b@c.example, 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, call +1 (377) 555-0271"
    assert [(text[a:b], k) for a, b, k in disclosure.personal_data(text)] == [
        ("a.b@c.example", "email"), ("10.0.0.25", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (377) 555-0271", "phone"),
    ]
    assert disclosure.personal_data("1" * 50_000 + "a" * 50_000) == []
    filler = [(100 + i, sentence(40)) for i in range(40)]
    told = [(i, f"{sentence(4)} Quillon writes from q@mail.example {sentence(4)}") for i in range(6)]
    docs = spark.createDataFrame([*told, *filler, (200, None), (201, "")], "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert len(by_id) == 48 and not by_id[200]["spans"] and not by_id[100]["terms"]
    terms = {told[0][1][t["start"] : t["end"]] for t in by_id[0]["terms"]}
    assert "Quillon" in terms and not terms & set(VOCABULARY)
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(docs, found).collect()}
    assert "[EMAIL]" in clean[0] and "Quillon" not in clean[0] and clean[100] == filler[0][1] and clean[200] is None


def test_texts_with_very_many_spans_are_cut_in_one_pass():
    assert disclosure.replaced("aé@b.c, Bo x", [(0, 6, "email"), (3, 5, "term"), (8, 10, "term")]) == "[EMAIL],  x"
    unit = "x@y.example "  # made up
    spans = [(i * len(unit), i * len(unit) + 11, "email") for i in range(100_000)]
    assert disclosure.replaced(unit * 100_000, spans) == "[EMAIL] " * 100_000


def test_names_reveal_an_address_anywhere_in_the_text(spark):
    # made-up people and addresses
    people = {"Élodie": "e@mail.example", "Kim": "k@mail.example", "Борис": "b@mail.example", "李明": "l@mail.example"}
    told = [f"{name}: {sentence(30)}. {address}" for name, address in people.items() for _ in range(5)]
    copies = [f"Zorblax {sentence(30)} z@mail.example"] * 5
    texts = told + copies + [sentence(60) for _ in range(200)]
    found = disclosure.find_disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms = {r["doc_id"]: {texts[r["doc_id"]][t["start"] : t["end"]] for t in r["terms"]} for r in found.collect()}
    assert [terms[i] for i in range(20)] == [{name} for name in people for _ in range(5)]
    assert not any(terms[i] for i in range(20, len(texts)))


def test_archives_round_trip(spark):
    payloads = [b"<p>one</p>", b"", b"<p>one</p>", bytes(range(256)) * 50, b"\r\n\r\nWARC/1.1\r\n\r\n", b""]
    pages = spark.createDataFrame([(i, "http://x.example/ a" if i else None, bytearray(p)) for i, p in enumerate(payloads)], "page_id long, url string, payload binary")
    written = archives.write_archives(pages, archives.find_revisits(pages), chunk=1000)
    chunks = archives.read_archives(written, chunk=700).orderBy("page_id", "chunk_no").collect()
    last = {r["page_id"]: r for r in chunks if r["last"]}
    for i, payload in enumerate(payloads):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (last[i]["payload_bytes"], last[i]["payload_digest"]) == (len(payload), digest)
        if last[i]["record_type"] == "response":
            assert b"".join(r["chunk"] for r in chunks if r["page_id"] == i) == payload
    assert {i: last[i]["refers_to"] for i in last if last[i]["record_type"] == "revisit"} == {2: 0, 5: 1}
    assert archives.read_archives(archives.write_archives(pages.limit(0), archives.find_revisits(pages.limit(0)))).count() == 0


def test_model_scores_are_probabilities_and_base_is_exact(spark, docs, rows):
    train = docs.where("doc_id % 5 != 0")
    model = class_model.train_class_model(train, clustered=10, classes=3, dictionary=18)
    counts = Counter(w for r in rows if r[0] % 5 for w in [*(r[1] or "").split(), None])
    total, types = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (total, types)
    scored = {r["doc_id"]: r for r in class_model.score_texts(docs, model).collect()}
    for i, text, *_ in rows:
        words = [*(text or "").split(), None]
        assert scored[i]["n_tokens"] == len(words) and scored[i]["n_known"] == sum(counts[w] > 0 for w in words)
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert scored[i]["base_score"] == pytest.approx(base) and scored[i]["score"] <= 0
    nothing = class_model.train_class_model(docs.limit(0))
    assert class_model.score_texts(docs, nothing).count() == len(rows)


def test_vectors_link_like_brute_force(spark):
    import numpy as np

    draw = np.random.default_rng(3)
    points = draw.normal(size=(700, 16))
    points[:200] = points[0] + 0.05 * draw.normal(size=(200, 16))
    points[300:310] = points[299]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [1.0, 2.0])]
    rows = [(i, p) for i, p in enumerate(points.tolist())] + odd
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard=300, block=256)
    found = {r["vec_id"]: r for r in got.collect()}
    assert len(found) == 706
    links = sum(found[i]["n_links"] for i in range(700))
    assert 0.97 * near.sum() <= links <= near.sum()
    assert {found[i]["component_id"] for i in range(200)} == {0} and {found[i]["component_id"] for i in range(299, 311)} <= {299, found[310]["component_id"]}
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i, _ in odd)


def test_many_vectors_are_copied_to_few_blocks():
    for count in (50_000, 600_000):
        shards, blocks = vectors.split(count, 64)
        assert shards + blocks <= 20 and shards * blocks >= 7
    assert vectors.split(600_000, 4096)[1] == 74  # long vectors keep small blocks


def test_rare_links_are_found_where_the_search_fails():
    import numpy as np
    import pandas as pd

    draw = np.random.default_rng(5)
    points = draw.normal(size=(6000, 24))
    points[3001:3021] = points[1000:1020]  # the only links between the two halves
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    rows = pd.DataFrame({"shard": 0, "order": np.arange(6000), "vec_id": np.arange(6000), "unit": list(unit)})
    graph = vectors._build(rows[:3000])
    graph["layers"] = [[np.full_like(links, 3000) for links in own] for own in graph["layers"]]  # a search gets nowhere
    found = vectors._query(graph, rows[3000:][["vec_id", "unit"]], 0.9)
    assert found["n_links"].sum() == 20


def test_links_near_the_limit_are_judged_in_double_precision_from_both_sides():
    import numpy as np
    import pandas as pd

    draw = np.random.default_rng(7)
    first = draw.normal(size=(300, 24))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away = draw.normal(size=first.shape)
    away -= np.einsum("ij,ij->i", away, first)[:, None] * first
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosines = 0.9 + draw.uniform(-1e-8, 1e-8, (300, 1))
    unit = np.concatenate([first, cosines * first + np.sqrt(1 - cosines**2) * away])
    rows = pd.DataFrame({"shard": 0, "order": np.arange(600), "vec_id": np.arange(600), "unit": list(unit)})
    found = vectors._query(vectors._build(rows), rows[["vec_id", "unit"]], 0.9).groupby("vec_id")["n_links"].sum()
    want = np.einsum("ij,ij->i", unit[:300], unit[300:]) >= 0.9
    assert (found[:300].to_numpy() == want).all() and (found[300:].to_numpy() == want).all()


def class_likelihood(pairs, of):
    """Log likelihood of the class bigrams and of the words in their classes, up to a constant."""
    import numpy as np

    one = np.eye(max(of) + 1)[of]
    table = one.T @ pairs @ one
    weigh = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return weigh(table) - weigh(table.sum(axis=0)) - weigh(table.sum(axis=1))


def test_gain_of_a_move_is_what_the_likelihood_gains():
    import numpy as np

    pairs = np.random.default_rng(2).integers(0, 9, (12, 12)).astype(float)
    of = np.array([0, 1, 2, 0, 1, 2, 0, 1, 2, 3, 3, 4])
    for word in (1, 9):  # of a class of several, and of the open class
        table = np.zeros((5, 5))
        others = np.arange(12) != word
        for i in np.flatnonzero(others):
            np.add.at(table[of[i]], of[others], pairs[i, others])
        after, before = (np.bincount(of[others], side[others], 5) for side in (pairs[word], pairs[:, word]))
        gain = class_model.gain_of_joining(table, after, before, pairs[word, word], 3)
        moved = [class_likelihood(pairs, np.where(others, of, c)) for c in range(3)]
        assert np.allclose(gain - gain[0], np.array(moved) - moved[0])


def test_words_beyond_the_frequent_ones_join_the_class_of_their_use(spark):
    """Made-up names and verbs alternate; each rare one is used like the frequent ones of its kind."""
    names, verbs = [f"name{i}" for i in range(40)], [f"verb{i}" for i in range(40)]
    draw = random.Random(4)
    pick = lambda kind: kind[min(int(draw.expovariate(0.12)), 39)]
    texts = [(i, " ".join(pick(kind) for _ in range(30) for kind in (names, verbs))) for i in range(60)]
    model = class_model.train_class_model(spark.createDataFrame(texts, "doc_id long, text string"), clustered=12, classes=2)
    known, frequency, of, *_ = model.shared.value
    kinds = {w: int(c) for w, c, n in zip(known, of, frequency) if n > 1}
    assert len({c for w, c in kinds.items() if w.startswith(b"name")}) == 1 and len(set(kinds.values())) == 2 and len(kinds) > 40


def test_label_model_corrects_wrong_labels():
    import numpy as np

    draw = np.random.default_rng(6)
    truth = draw.random(2000) < 0.3
    votes = np.column_stack([np.where(truth, draw.random(2000) < 0.8, draw.random(2000) < 0.03) for _ in range(8)]).astype(np.uint8)
    labels = np.where(draw.random(2000) < 0.1, ~truth, truth).astype(int)  # a tenth is wrong
    found = toxicity.label_model(votes, labels) > 0.5
    assert (found != truth).mean() < 0.01 < 0.05 < (labels != truth).mean()


def test_toxicity_is_learned_whatever_the_insults(spark):
    """The insults are made up for this test, so only the labels can tell that they are toxic."""
    draw = random.Random(8)
    insults = ["zorvik", "blenk", "quatsk", "trumfel", "ugg", "snarvo"]
    rows = []
    for i in range(600):
        words = [draw.choice(VOCABULARY) for _ in range(40)]
        if i % 4 == 0:
            for insult in draw.sample(insults, 3):
                words.insert(draw.randrange(40), insult)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 400"), model, ["toxic"]).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored)
    nothing_known = toxicity.train_toxicity(table.select("doc_id", "text"), table.where("toxic = 0").select("doc_id", "toxic"))
    said = spark.createDataFrame([(1, "You are an idiot, a worthless git!"), (2, "A worthy thing to say.")], "doc_id long, text string")
    assert [r.score >= 0.7 for r in toxicity.score_toxicity(said, nothing_known, ["doc_id"]).orderBy("doc_id").collect()] == [True, False]


def test_a_page_without_payload_is_archived_as_an_empty_one(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, bytearray(b"x"))], "page_id long, url string, payload binary")
    read = archives.read_archives(archives.write_archives(pages, archives.find_revisits(pages))).where("last").collect()
    assert {r.page_id: r.payload_bytes for r in read} == {1: 0, 2: 1}

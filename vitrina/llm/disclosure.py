"""Personal data in texts, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Words in the
same document can reveal one even after it is removed, such as the name of its owner. How
strongly a term does so is estimated from the whole corpus: the share of the entity's
information content that the term supplies, from how many documents have both and each of
them. Terms above a threshold are protected too.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import keep
from .textrows import map_texts
from .word_counts import word_counts

KINDS = ("email", "ip", "card", "phone", "term")
MAILBOX_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The patterns start only where a longer match could not have started earlier.
MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]+")


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in MAILBOX_CHARS:
            start -= 1
        domain = MAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of personal data, by start and then kind."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((*m.span(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def terms_of(text: str) -> list[tuple[str, int, int]]:
    """All words in lower case, with start and end."""
    return [(m[0].lower(), *m.span()) for m in TERM.finditer(text)]


def terms_outside(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[str, int, int]]:
    """The words that touch none of the spans, which are in the order of their starts."""
    found, following, covered = [], 0, 0
    for term, a, b in terms_of(text):
        while following < len(spans) and spans[following][0] < b:
            covered = max(covered, spans[following][1])
            following += 1
        if covered <= a:
            found.append((term, a, b))
    return found


SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())])
WORD = T.StructType([T.StructField("term", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def _sets_of_rows(rows: DataFrame, name: str) -> DataFrame:
    """For each ``name``: in how many rows and different surroundings it is, and a number for this set of rows.

    What occurs in exactly the same rows shares a number, so it is compared with others once.
    """
    together = F.sum(F.xxhash64("row_no").cast("decimal(38,0)"))
    counted = rows.groupBy(name, "surroundings").agg(F.count("*").alias("n"), together.alias("rows")).groupBy(name)
    summed = counted.agg(F.sum("n").alias("n_rows"), F.count("*").alias("places"), F.sum("rows").alias("rows"))
    return summed.select(name, "n_rows", "places", F.xxhash64("n_rows", "rows").alias(f"{name}_set"))


def find_disclosures(docs: DataFrame, key: str = "doc_id", share: float = 0.9, support: int = 3) -> DataFrame:
    """For each document its ``spans`` of personal data and its ``terms`` that reveal some.

    Both are arrays of start, end (in characters, exclusive) and kind. A term reveals an
    entity if it supplies at least ``share`` of the entity's information content and they
    occur together in ``support`` different texts, so that copies of one text prove
    nothing. NULL texts are empty. Rows may share a key; each is returned.
    """

    def work():
        def find(texts: list) -> dict:
            decoded = [t.decode() if t else "" for t in texts]
            spans = [personal_data(t) for t in decoded]
            as_span = [[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in spans]
            entities = [sorted({f"{k}:{t[a:b]}" for a, b, k in s}) for t, s in zip(decoded, spans, strict=True)]
            words = [[dict(zip(WORD.names, w, strict=True)) for w in terms_outside(t, s)] if s else [] for t, s in zip(decoded, spans, strict=True)]
            return {"spans": as_span, "entities": entities, "words": words}

        return find

    schema = T.StructType(
        [T.StructField("spans", T.ArrayType(SPAN)), T.StructField("entities", T.ArrayType(T.StringType())), T.StructField("words", T.ArrayType(WORD))]
    )
    rows = docs.select(F.col(key).alias("key"), "text").withColumn("row_no", F.monotonically_increasing_id())
    found = keep(map_texts(rows, ["key", "row_no"], schema, work), "personal-data")
    whole = float(max(found.count(), 1))
    some = found.where(F.size("spans") > 0).withColumn("surroundings", F.xxhash64("words.term"))

    in_rows = some.select("row_no", "surroundings", F.explode("entities").alias("entity"))
    entities = keep(_sets_of_rows(in_rows, "entity").where(F.col("places") >= support).withColumnRenamed("n_rows", "n_entity"), "entities")
    known = in_rows.join(entities, "entity").select("row_no", "surroundings", "entity_set", "n_entity").distinct()
    known = keep(known, "known-entities")
    # a term in more documents than this supplies too little, even if it is in all that have the entity
    most = whole * F.pow(F.col("n_entity") / (whole + 1), F.lit(share))
    limit = known.agg(F.max(most)).first()[0] or 0.0

    counts = word_counts(docs, split=lambda text: {term for term, _, _ in terms_of(text.decode())})
    alone = counts.where(F.col("count").between(support, limit)).select(F.col("word").cast("string").alias("term"), F.col("count").alias("n_term"))
    with_terms = some.join(known.select("row_no").distinct(), "row_no", "left_semi")
    in_rows = with_terms.select("row_no", "surroundings", F.explode(F.array_distinct("words.term")).alias("term")).join(alone, "term")
    in_rows = keep(in_rows, "terms-in-rows")
    sets = _sets_of_rows(in_rows, "term").where(F.col("places") >= support).select("term", "term_set")
    # terms of one set may differ in how many other documents have them
    in_rows = keep(in_rows.join(sets, "term").select("row_no", "term", "term_set", "n_term"), "known-terms")

    pairs = known.join(in_rows.select("row_no", "term_set", "n_term").distinct(), "row_no").where(F.col("n_term") <= most)
    pair = ["entity_set", "term_set", "n_entity", "n_term"]
    together = pairs.groupBy(*pair, "surroundings").agg(F.count("*").alias("n")).groupBy(*pair).agg(F.sum("n").alias("n_both"), F.count("*").alias("places"))
    supplied = F.log(F.col("n_both") * F.lit(whole) / (F.col("n_term") * F.col("n_entity"))) / F.log(F.lit(whole + 1) / F.col("n_entity"))
    revealing = keep(together.where((F.col("places") >= support) & (supplied >= share)).select(*pair), "revealing")

    told = pairs.join(revealing, pair, "left_semi").select("row_no", "term_set", "n_term").distinct()
    told = in_rows.join(told, ["row_no", "term_set", "n_term"], "left_semi").groupBy("row_no").agg(F.collect_set("term").alias("told"))
    revealed = F.filter("words", lambda w: F.array_contains("told", w["term"]))
    terms = F.transform(revealed, lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.lit("term").alias("kind")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return found.join(told, "row_no", "left").select(F.col("key").alias(key), "spans", F.coalesce(terms, none).alias("terms"))


def replaced(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with its spans, in the order of their starts, replaced by their kinds; terms go."""
    pieces, at = [], 0
    for start, end, kind in spans:
        if end > at:
            pieces += text[at:start], "" if kind == "term" else f"[{kind.upper()}]"
            at = end
    return "".join([*pieces, text[at:]])


def sanitise(docs: DataFrame, found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents with personal data replaced by its kind and revealing terms removed.

    ``found`` is what ``find_disclosures`` returns for them; keys must be unique.
    """
    spans = found.where(F.size("spans") > 0).select(F.col(key).alias("found_key"), F.array_sort(F.concat("spans", "terms")).alias("found"))
    joined = docs.select(F.struct("*").alias("row")).join(spans, F.col("row").getField(key) == F.col("found_key"), "left")
    clean = F.udf(lambda text, found: text if found is None else replaced(text, found), "string")(F.col("row.text"), F.col("found"))
    return joined.select(*[clean.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])

"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines over the shares of hashed three-byte letter sequences
decide between two families or two languages of one family at a time; most votes win.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import keep
from .textrows import map_texts

#: Families of common languages; a language not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "sk": "slavic", "bg": "slavic",
}
UNDETERMINED = "und"
FEATURES = 2048
#: Texts of each language that the classifiers are fitted on, at most about this many.
SAMPLE = 1000
#: ASCII letters in lower case and all bytes beyond ASCII; anything else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def has_letters(text: bytes | None) -> bool:
    if not text:
        return False
    letters = text.translate(LETTERS)
    return any(97 <= b <= 122 for b in letters[:100]) or not letters.isspace() and any(map(str.isalpha, text.decode()))


def sequences(text: bytes):
    """Numbers below FEATURES for all three-byte sequences of the words and their edges."""
    import numpy as np

    b = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)) >> np.uint32(21)


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]  # a positive margin speaks for the first
    weights: object  # FEATURES x pairs
    biases: object

    def margins(self, text: bytes):
        import numpy as np

        total, count = np.zeros(len(self.pairs)), 0
        for start in range(0, len(text), 1 << 20):  # a long text in pieces
            codes = sequences(text[start : start + (1 << 20)])
            total += self.weights[codes].sum(axis=0, dtype=np.float64)
            count += len(codes)
        return total / max(count, 1) + self.biases

    def _choose(self, names: list[str], margins: dict) -> tuple[str, float]:
        """The name with most votes, ties by the sum of margins; how sure its closest vote is."""
        import math

        def faced(name: str) -> list[float]:
            return [m if a == name else -m for (a, b), m in margins.items() if name in (a, b) and {a, b} <= set(names)]

        best = max(names, key=lambda n: (sum(m > 0 for m in faced(n)), sum(faced(n))))
        return best, 1 / (1 + math.exp(-max(-30.0, min(30.0, 2 * min(faced(best), default=15.0)))))

    def predict(self, text: bytes | None) -> tuple[str, float]:
        if not self.families or not has_letters(text):
            return UNDETERMINED, 0.0
        margins = dict(zip(self.pairs, self.margins(text).tolist(), strict=True))
        family, sure = self._choose(list(self.families), margins)
        language, surer = self._choose(self.families[family], margins)
        return language, sure * surer


def train_languages(docs: DataFrame, families: dict[str, str] = FAMILIES, sample: int = SAMPLE) -> LanguageModel:
    """Fit the classifiers on documents with a ``doc_id``, ``text`` and ``lang``.

    Rows without a language are not used. At most about ``sample`` texts of each language
    are drawn by a hash of the id, the same ones every time. Without any labelled text the
    model predicts nothing but ``und``.
    """
    import numpy as np

    labelled = docs.where(F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    groups: dict[str, list[str]] = {}
    for language in sorted(counts):
        groups.setdefault(f"family {families.get(language, language)}", []).append(language)
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, sample / count).otherwise(share)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def work():
        def shares(texts: list) -> dict:
            rows = []
            for text in texts:
                codes = sequences(text or b"")
                rows.append((np.bincount(codes, minlength=FEATURES) / max(len(codes), 1)).astype(np.float32))
            return {"shares": rows}

        return shares

    schema = T.StructType([T.StructField("shares", T.ArrayType(T.FloatType()))])
    rows = keep(map_texts(drawn, ["lang"], schema, work), "languages")
    family_of = {language: family for family, members in groups.items() for language in members}
    pairs = [*combinations(groups, 2), *(p for members in groups.values() for p in combinations(members, 2))]
    roles = [
        (lang, i, 1.0 if name == first else -1.0)
        for lang, family in family_of.items()
        for i, (first, second) in enumerate(pairs)
        for name in (family if first in groups else lang,)
        if name in (first, second)
    ]
    weights, biases = np.zeros((FEATURES, len(pairs)), np.float32), np.zeros(len(pairs))
    if roles:
        role = docs.sparkSession.createDataFrame(roles, "of_lang string, pair int, side double")
        dealt = rows.join(F.broadcast(role), F.col("lang") == F.col("of_lang")).select("pair", "side", "shares")
        for r in dealt.groupBy("pair").applyInPandas(_fit_pair, "pair int, weights array<float>, bias double").collect():
            weights[:, r["pair"]], biases[r["pair"]] = r["weights"], r["bias"]
    return LanguageModel(groups, pairs, weights, biases)


def _fit_pair(sample: pd.DataFrame) -> pd.DataFrame:
    """A linear support vector machine between the two sides of one pair's bounded sample.

    The squared hinge loss with a small penalty is minimised by accelerated gradient
    steps. Sequences count by how much their share varies, which speeds up the descent.
    """
    import numpy as np
    import pandas as pd

    sample = sample.sort_values(["side", "shares"], key=lambda c: c if c.name == "side" else c.map(lambda v: v.tobytes()))
    y = sample["side"].to_numpy().astype(np.float32)
    x = np.ones((len(y), FEATURES + 1), np.float32)  # changed in place: a sample is held once
    for row, shares in enumerate(sample["shares"]):
        x[row, :-1] = shares
    mean = x[:, :-1].mean(axis=0, dtype=np.float64)
    x[:, :-1] -= mean.astype(np.float32)
    scale = 1 / (np.sqrt(np.einsum("ij,ij->j", x, x)[:-1].astype(np.float64) / len(x)) + 1e-3)
    x[:, :-1] *= (scale / np.sqrt(FEATURES)).astype(np.float32)
    step = 1 / (2 * np.linalg.norm(x.T @ x / len(x), 2) + 1e-4)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(300):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (1e-4 * ahead - 2 * x.T @ (y * short) / len(x))
        w, ahead = new, new + i / (i + 3) * (new - w)
    weights = w[:-1].astype(np.float64) * scale / np.sqrt(len(mean))
    bias = float(w[-1] - weights @ mean)
    return pd.DataFrame({"pair": [sample["pair"].iloc[0]], "weights": [weights.astype(np.float32)], "bias": [bias]})


def predict_languages(docs: DataFrame, model: LanguageModel, carried: list[str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the columns ``carried``.

    Whole texts are read. NULL texts and texts without any letter are ``und`` with score 0.
    """

    def work():
        def predict(texts: list) -> dict:
            found = [model.predict(t) for t in texts]
            return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return predict

    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return map_texts(docs, carried, schema, work)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told; ``lang`` is filled in where it was NULL.

    A model that has learned no language cannot reject any: then all texts with letters
    are kept, and ``lang`` stays NULL.
    """
    packed = docs.select(F.struct("*").alias("row"), "text")
    if model.families:
        found = predict_languages(packed, model, ["row"]).where(F.col("lang_pred") != UNDETERMINED)
    else:
        lettered = T.StructType([T.StructField("lettered", T.BooleanType())])
        found = map_texts(packed, ["row"], lettered, lambda: lambda texts: {"lettered": [has_letters(t) for t in texts]})
        found = found.where("lettered").withColumn("lang_pred", F.lit(None).cast("string"))

    def column(name: str) -> Column:
        value = F.col(f"row.`{name}`")
        return (F.coalesce(value, "lang_pred") if name == "lang" else value).alias(name)

    return found.select(*map(column, docs.columns))

"""Toxicity scores from weak supervision.

Many crude voters look for words: some from a lexicon of insults and profanity in several
languages, more for words and stems that stand out in texts labelled toxic. A generative label model weighs them, without trusting
any: it estimates how often each voter fires on toxic and on clean texts, and counts
voters that fire together only once. The posterior labels train a linear classifier,
which scores every text.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .languages import LETTERS
from .store import keep
from .textrows import map_texts

#: Insults and profanity in English, German, French and Spanish, as whole words.
LEXICON = tuple(
    "arse arsehole ass asshole bastard bastards bitch bitches bullshit coward creep cretin cunt damned dickhead dimwit douche "
    "dumb dumbass fag fool freak fuck fucker fucking git halfwit idiot idiots imbecile jackass jerk liar loser losers lowlife "
    "moron morons motherfucker nitwit pathetic piss prick pussy scum scumbag shit shithead shitty slut sod stupid swine twat "
    "twit vermin wanker whore worthless "
    "arsch arschloch blödmann depp dummkopf fotze hurensohn idioten miststück scheiße schlampe schwachkopf trottel vollidiot wichser "
    "abruti connard connasse conne crétin débile enculé merde ordure pétasse putain salaud salope "
    "cabrón capullo estúpido gilipollas idiota imbécil mierda pendejo puta zorra".split()
)
#: Letters of the shortest words that count.
SHORTEST = 3
#: Labelled texts that voters and classifier are fitted on, at most.
SAMPLE = 20_000
VOTERS = 200
FEATURES = 3000


#: So many words of one text with the same stem make a pattern of their own.
REPEATED = 3


def stem(word: str) -> str:
    return word[:5]


def text_words(text: bytes | None) -> set[bytes]:
    return set(text.translate(LETTERS).split()) if text else set()


def text_features(text: bytes | None) -> set[str]:
    """The words of at least ``SHORTEST`` letters, their stems, and ``stem+`` for stems that repeat."""
    words = {w for w in (w.decode() for w in text_words(text)) if len(w) >= SHORTEST}
    counts = Counter(map(stem, words))
    return words | set(counts) | {f"{s}+" for s, n in counts.items() if n >= REPEATED}


def label_model(votes, labels, rounds: int = 20):
    """Posterior probability that each text is toxic, from votes (texts x voters, 0 or 1).

    The given labels take part as one more voter whose accuracy is estimated like the
    others'. Expectation maximisation alternates between the texts' posteriors and each
    voter's rates on either class. A voter's say is divided by the number of voters that
    agree with it beyond what the class explains, so that copies of a voter count once.
    """
    import numpy as np

    seen = np.column_stack([labels, votes]).astype(np.float64)
    posterior = np.clip(labels, 0.02, 0.98).astype(np.float64)
    for _ in range(rounds):
        on_toxic = (posterior @ seen + 0.5) / (posterior.sum() + 1)
        on_clean = ((1 - posterior) @ seen + 0.5) / ((1 - posterior).sum() + 1)
        rest = seen - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        say = 1 / np.maximum(1, np.where(together > 0.3, together, 0).sum(axis=0))
        fired, silent = np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean))
        odds = np.log(posterior.mean() / (1 - posterior.mean())) + seen @ (say * (fired - silent)) + (say * silent).sum()
        posterior = 1 / (1 + np.exp(-np.clip(odds, -20, 20)))
    return posterior


def train_toxicity(docs: DataFrame, labels: DataFrame, lexicon: tuple[str, ...] = LEXICON, sample: int = SAMPLE) -> tuple[dict[str, float], float]:
    """Weights of words and stems, and the intercept of the linear classifier.

    ``labels`` has ``doc_id`` and ``toxic``; NULL labels are not used, and at most
    ``sample`` labelled rows are drawn by a hash of their id. Where they show only one
    class, the classifier knows the lexicon alone.
    """
    import numpy as np

    ordered = labels.where("toxic is not null").select(F.col("doc_id").alias("labelled_id"), "toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = F.broadcast(ordered.limit(sample))

    def work():
        return lambda texts: {"stems": [sorted(text_features(t)) for t in texts]}

    labelled = docs.join(drawn, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "toxic")
    found = keep(map_texts(labelled, ["doc_id", "toxic"], T.StructType([T.StructField("stems", T.ArrayType(T.StringType()))]), work), "stems")
    classes = {r["toxic"]: r["count"] for r in found.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        return {s: 4.0 for s in lexicon}, -3.0
    toxic, clean = classes[1], classes[0]
    by_stem = found.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    rate_t, rate_c = F.col("t") / toxic, F.col("c") / clean
    pooled = (F.col("t") + F.col("c")) / (toxic + clean)
    stands_out = (rate_t - rate_c) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean) + 1e-12)
    scored = keep(by_stem.where("t + c >= 5").withColumn("z", stands_out), "stem-scores")
    top = [r["stem"] for r in scored.where("z > 5 and t > 3 * c").orderBy(F.desc("z"), "stem").limit(VOTERS).collect()]
    voters = sorted({*top, *lexicon})
    features = sorted({*voters, *(r["stem"] for r in scored.where("abs(z) > 4").orderBy(F.desc(F.abs("z")), "stem").limit(FEATURES).collect())})

    fired = found.select("doc_id", "toxic", F.array_intersect("stems", F.array(*map(F.lit, voters))).alias("voters")).orderBy("doc_id").collect()
    place = {v: i for i, v in enumerate(voters)}
    votes = np.zeros((len(fired), len(voters)), np.uint8)
    for row, r in enumerate(fired):
        votes[row, [place[v] for v in r["voters"]]] = 1
    posterior = label_model(votes, np.array([r["toxic"] for r in fired]))
    spark = docs.sparkSession
    posteriors = spark.createDataFrame([(r["doc_id"], float(p)) for r, p in zip(fired, posterior, strict=True)], "posterior_id bigint, p double")
    vectorizer = CountVectorizerModel.from_vocabulary(features, inputCol="stems", outputCol="features").setBinary(True)
    soft = vectorizer.transform(found).join(F.broadcast(posteriors), F.col("doc_id") == F.col("posterior_id"))
    rows = soft.select("features", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight")))).alias("side"))
    rows = rows.select("features", "side.label", "side.weight")
    fitted = LogisticRegression(regParam=1e-4, maxIter=60, weightCol="weight", standardization=False).fit(rows)
    return dict(zip(features, fitted.coefficients.toArray().tolist(), strict=True)), fitted.intercept


def score_toxicity(docs: DataFrame, model: tuple[dict[str, float], float], carried: list[str]) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the whole text is toxic, to ``carried``.

    Empty and NULL texts get the classifier's intercept.
    """
    weights, intercept = model

    def work():
        import math

        known: dict[bytes, tuple[str, ...]] = {}

        def features(word: bytes) -> tuple[str, ...]:
            """What the classifier knows of a word: itself, its stem, its stem as one of several."""
            found = known.get(word)
            if found is None:
                if len(known) > 200_000:  # bounds the memory; words are looked up anew afterwards
                    known.clear()
                name = word.decode()
                found = tuple(s for s in {name, stem(name), f"{stem(name)}+"} if s in weights) if len(name) >= SHORTEST else ()
                known[word] = found
            return found

        def score(texts: list) -> dict:
            scores = []
            for text in texts:
                present = Counter(s for w in text_words(text) for s in features(w))
                odds = intercept + math.fsum(weights[s] for s, n in present.items() if n >= REPEATED or s[-1] != "+")
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
            return {"score": scores}

        return score

    return map_texts(docs, carried, T.StructType([T.StructField("score", T.DoubleType())]), work)

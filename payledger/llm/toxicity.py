"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over the words that separate toxic
from clean examples; all remaining words share one term, so a long clean text
that holds one such word by chance stays nearest to clean examples. The
nearest examples are found exactly by cosine in an inverted index whose
postings are cut into blocks: the largest weight of each term in each block
bounds what the block can reach, and blocks that can't enter the current
best are skipped. The neighbours vote, nearer ones with more weight, and a
logistic fit on examples kept out of the index turns votes into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.samples import apply_logistic, fit_logistic, fold_of, training_texts
from payledger.sources.tables import read_table

WORD = re.compile(r"\w+")
BLOCK = 64
NEIGHBOURS = 15
RESULT = "struct<score:double,neighbours:array<struct<doc_id:bigint,similarity:double,toxic_share:double>>>"
#: Chi-square with one degree of freedom at about one in 100,000.
LEAST_CHI2 = 19.5
#: So many times as common among toxic examples; words of a topic or language differ less.
LEAST_LIFT = 4


def separating_words(examples: DataFrame, most_words: int) -> list[str]:
    """The words most telling of toxic examples, at most ``most_words``.

    Their presence has to depend on the label beyond chance, and strongly: in
    a large sample nearly every word differs a little.
    """
    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(WORD.findall(t.lower()))) for t in texts.to_pylist()], pa.list_(pa.string()))

    n1, n0 = (examples.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first())
    if not n1 or not n0:
        return []
    a, b = F.col("a"), F.col("b")
    n, seen = n1 + n0, F.col("a") + F.col("b")
    chi2 = n * F.pow(a * (n0 - b) - b * (n1 - a), 2) / (seen * (n - seen) * F.lit(float(n1)) * n0)
    counted = (examples.select("label", F.explode(distinct_words("text")).alias("word")).groupBy("word")
               .agg(F.sum("label").cast("double").alias("a"), F.sum(1 - F.col("label")).cast("double").alias("b"))
               .filter((seen >= 3) & (seen < n) & (a * n0 >= LEAST_LIFT * b * n1)).select("word", chi2.alias("chi2")).filter(F.col("chi2") >= LEAST_CHI2))
    return [r["word"] for r in counted.orderBy(F.desc("chi2"), "word").limit(most_words).collect()]


class ExampleIndex:
    """Block-max inverted index over labelled examples, each given as {term: count}; term 0 stands for other words."""

    def __init__(self, ids: list[int], counts: list[dict[int, int]], labels: list[int], weights: list[float], terms: int):
        seen = np.ones(terms)
        for c in counts:
            seen[list(c)] += 1
        self.idf = np.log((2 + len(counts)) / seen) + 1
        merged: dict[tuple, list] = {}  # examples with one and the same vector vote together
        for i, c, y, w in zip(ids, counts, labels, weights):
            own_terms, values = self.vector(c)
            entry = merged.setdefault((tuple(own_terms), tuple(np.round(values, 9))), [i, 0, 0])
            entry[0] = min(entry[0], i)
            entry[1] += w * y
            entry[2] += w
        entries = sorted(merged.items(), key=lambda e: (max(zip(e[0][1], e[0][0]), default=(0, 0))[::-1], e[1][0]))
        self.ids = np.array([e[1][0] for e in entries], np.int64)
        self.share = np.array([e[1][1] / e[1][2] for e in entries])
        blocks = -(-len(entries) // BLOCK)
        postings = sorted((t, i, w) for i, (key, _) in enumerate(entries) for t, w in zip(*key))
        self.local = np.array([i % BLOCK for _, i, _ in postings], np.int64)
        self.weight = np.array([w for _, _, w in postings])
        cells = np.array([t * blocks + i // BLOCK for t, i, _ in postings], np.int64)
        self.starts = np.searchsorted(cells, np.arange(terms * blocks + 1))
        self.block_max = np.zeros(terms * blocks)
        np.maximum.at(self.block_max, cells, self.weight)
        self.block_max = self.block_max.reshape(terms, blocks)

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(sorted(counts), np.int64)
        weights = (1 + np.log([counts[t] for t in terms])) * self.idf[terms] if len(terms) else np.zeros(0)
        return terms, weights / (np.linalg.norm(weights) or 1)

    def search(self, counts: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k entries with the highest cosine, best first (ties: smaller entry first), and their cosines."""
        terms, query = self.vector(counts)
        bounds = query @ self.block_max[terms]
        blocks = self.block_max.shape[1]
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if len(found) == k and bounds[b] < scores[-1] - 1e-9:
                break
            own = np.zeros(min(BLOCK, len(self.ids) - b * BLOCK))
            for t, q in zip(terms, query):
                lo, hi = self.starts[t * blocks + b], self.starts[t * blocks + b + 1]
                own[self.local[lo:hi]] += q * self.weight[lo:hi]
            found, scores = np.append(found, np.arange(len(own)) + b * BLOCK), np.append(scores, own)
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
        return found, scores

    def votes(self, counts: dict[int, int]) -> tuple[float, np.ndarray, np.ndarray]:
        """Share of toxic votes among the nearest entries, each weighted by nearness, with the entries and cosines."""
        found, scores = self.search(counts, NEIGHBOURS)
        weights = 1 / (1.02 - np.minimum(scores, 1)) ** 2
        return (float(weights @ self.share[found] / weights.sum()) if len(found) else 0.0), found, scores


class ToxicityModel:
    """Scores whole texts; built on the driver from a bounded sample, and small enough to broadcast."""

    def __init__(self, words: list[str], examples: list[tuple[int, dict[int, int], int, float]]):
        self.words = {w: i + 1 for i, w in enumerate(words)}
        examples = sorted(examples, key=lambda e: (e[0], e[2]))
        kept_out = examples[::4] if len(examples) >= 40 else examples
        indexed = [e for i, e in enumerate(examples) if i % 4] if len(examples) >= 40 else examples
        self.index = ExampleIndex(*([e[i] for e in indexed] for i in range(4)), len(words) + 1)
        raw = np.array([[self.index.votes(c)[0]] for _, c, *_ in kept_out]).reshape(-1, 1)
        self.calibration = fit_logistic(raw, *(np.array([e[i] for e in kept_out], float) for i in (2, 3)))
        self.plain = None
        self.plain = self.score({0: 1})[0], []  # texts without separating words are all alike: one score, no evidence

    def count(self, text: str) -> dict[int, int]:
        words = WORD.findall(text.lower())
        counts = Counter(map(self.words.__getitem__, filter(self.words.__contains__, words)))
        other = len(words) - sum(counts.values())
        return {**counts, 0: other} if other or not counts else dict(counts)

    def score(self, counts: dict[int, int]) -> tuple[float, list[dict]]:
        if self.plain is not None and len(counts) == 1 and 0 in counts:
            return self.plain
        raw, found, cosines = self.index.votes({t: max(c, 1) for t, c in counts.items()})
        evidence = [{"doc_id": int(self.index.ids[i]), "similarity": float(s), "toxic_share": float(self.index.share[i])}
                    for i, s in zip(found[:3], cosines)]
        return float(apply_logistic(np.array([[raw]]), self.calibration)[0]), evidence


def fit_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                 per_class: int = 4000, most_words: int = 1000) -> ToxicityModel:
    """Fit on about ``per_class`` labelled documents of each class outside the held-out fold.

    That bound and ``most_words`` also bound what reaches the driver: each
    example is a few word counts, never a text. Null texts count as empty,
    null labels are left out. Without examples of both classes, every
    document gets the same score.
    """
    examples = training_texts(documents, labels.filter(F.col("toxic").isin(0, 1)), "toxic", folds, held_out, per_class)
    words = separating_words(examples, most_words)
    position = {w: i + 1 for i, w in enumerate(words)}

    @F.arrow_udf("array<struct<term:int,count:int>>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            found = Counter(position.get(w, 0) for w in WORD.findall(text.lower())) or {0: 1}
            rows.append([{"term": t, "count": c} for t, c in found.items()])
        return pa.array(rows, pa.list_(pa.struct([("term", pa.int32()), ("count", pa.int32())])))

    rows = examples.select("doc_id", counted("text").alias("counts"), "label", "weight").collect()
    return ToxicityModel(words, [(r["doc_id"], {c["term"]: c["count"] for c in r["counts"]}, r["label"], r["weight"])
                                 for r in rows])


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: str = "text"):
    """Column expression: score (0 to 1) and up to three nearest examples of a text column; null counts as empty.

    A text without any of the model's words is not searched for: it gets the
    score of such texts and no examples.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        kind = pa.struct([("score", pa.float64()), ("neighbours", pa.list_(pa.struct(
            [("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic_share", pa.float64())])))])
        for texts in batches:
            found = (own.score(own.count(t.as_py() or "")) for t in texts)
            yield pa.array([{"score": s, "neighbours": n} for s, n in found], kind)

    return scored(F.col(text))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the labelled examples that speak for it.

    One row per row of ``documents``: ``doc_id``, ``held_out`` (in the fold
    that training never sees), ``score``, ``predicted`` (1 from a score of
    0.7) and ``neighbours``.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, root, "labels"))
    scored = documents.select("doc_id", toxicity_of(spark, model).alias("toxicity"))
    return scored.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"), "toxicity.neighbours")

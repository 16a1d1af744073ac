"""Document quality from a linear-chain conditional random field over lines.

Each line is described by what it is made of (capitals, symbols, columns,
digits, repeated words, repetition of the line in the document) and by the
same values of its neighbours. The chain labels every line good or bad; the
forward-backward marginals, weighted by line length, give the document's bad
share, and a logistic fit turns that into the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.batches import portions, utf8
from payledger.llm.samples import apply_logistic, fit_logistic, fold_of, training_texts
from payledger.sources.tables import read_table

SPACE, LOWER, UPPER, DIGIT, MARK, BAR, SYMBOL, INNER = range(8)
#: Class of every UTF-8 byte; bytes after the first of a character are INNER.
CLASSES = np.full(256, SYMBOL, np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = SPACE
CLASSES[97:123] = CLASSES[192:] = LOWER
CLASSES[65:91], CLASSES[48:58], CLASSES[128:192] = UPPER, DIGIT, INNER
CLASSES[[ord(c) for c in ".,;:'\"?-()"]] = MARK
CLASSES[ord("|")] = BAR
#: One random number for each byte; a word's sum tells words apart. Spaces add nothing.
BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 32, 256, dtype=np.uint32)
BYTE_CODES[CLASSES == SPACE] = 0
#: Lines or words summed up at a time.
STEP = 4096
OWN = 10
NEAR = 7
FEATURES = OWN + 2 * NEAR + 1


def sums(b: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum of ``table``'s values for the bytes from each start to the next, in steps, as numpy widens each byte to 64 bits."""
    ends = np.append(starts[STEP::STEP], len(b))
    return np.concatenate([np.add.reduceat(table[b[starts[i]:end]], starts[i:i + STEP] - starts[i])
                           for i, end in zip(range(0, len(starts), STEP), ends)])


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line of the texts, each line's length in bytes, and each text's number of lines.

    An empty text is one empty line.
    """
    joined = b"\n".join([*texts, b""])
    b = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(b == 10) + 1
    starts = np.append(0, ends[:-1])
    lines = np.array([t.count(b"\n") + 1 for t in texts])
    in_lines = lambda positions: np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
    count = [sums(b, starts, (CLASSES == k).astype(np.int64)) for k in range(INNER)]
    size = ends - starts - 1
    space = np.frombuffer(joined.translate((CLASSES == SPACE).tobytes()), bool)
    words = np.flatnonzero(~space & np.append(True, space[:-1]))
    n_words = np.maximum(in_lines(words), 1)
    codes = sums(b, words, BYTE_CODES) if len(words) else np.zeros(0, np.uint32)
    repeats = in_lines(words[1:][codes[1:] == codes[:-1]])
    codes_of_lines = sums(b, starts, BYTE_CODES).astype(np.uint64)
    keys = np.repeat(np.arange(len(texts), dtype=np.uint64), lines) << np.uint64(32) | codes_of_lines
    _, place, copies = np.unique(keys, return_inverse=True, return_counts=True)
    letters = np.maximum(count[LOWER] + count[UPPER], 1)
    own = np.column_stack([
        count[UPPER] / letters, np.minimum(count[SYMBOL] / n_words, 3), np.minimum(count[BAR] / n_words, 1),
        count[DIGIT] / np.maximum(size, 1), repeats / n_words, (copies[place] > 1) & (size >= 20),
        (count[UPPER] / letters > 0.6) & (letters >= 10), np.minimum(letters / n_words, 20) / 10,
        np.log1p(size) / 8, np.minimum(count[MARK] / n_words, 2)]).astype(np.float32)
    return own, size, lines


def with_neighbours(own: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Add the neighbouring lines' features (0 beyond a text's ends) and a constant."""
    before, after = np.zeros((2, len(own), NEAR), np.float32)
    before[1:], after[:-1] = own[:-1, :NEAR], own[1:, :NEAR]
    last = np.cumsum(lines)
    before[last - lines] = 0
    after[last - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)])


def forward_backward(evidence: np.ndarray, lines: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is bad, and that it and the line before are both [good, bad].

    ``evidence``: log odds of each line for bad; ``stay``: log weight of two
    good and of two bad lines in a row against a change. All texts advance
    together, longest first, one line a step.
    """
    odds = np.exp(np.clip(evidence, -30, 30))
    good, bad = np.exp(stay)
    order = np.argsort(-lines, kind="stable")
    length, first = lines[order], (np.cumsum(lines) - lines)[order]
    active = len(lines) - np.searchsorted(length[::-1], np.arange(lines.max(initial=0)), side="right")
    ahead, behind = np.empty(len(odds)), np.full(len(odds), 0.5)  # shares of the bad state
    for t, n in enumerate(active):
        at = first[:n] + t
        p = ahead[at - 1] if t else None
        to_bad, to_good = (p * bad + 1 - p, p + (1 - p) * good) if t else (1.0, 1.0)
        ahead[at] = odds[at] * to_bad / (odds[at] * to_bad + to_good)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        b, g = odds[at] * behind[at], 1 - behind[at]
        from_bad, from_good = b * bad + g, b + g * good
        behind[at - 1] = from_bad / (from_bad + from_good)
    marginal = ahead * behind / (ahead * behind + (1 - ahead) * (1 - behind))
    p, b, g = ahead[:-1], odds[1:] * behind[1:], 1 - behind[1:]
    both = np.stack([(1 - p) * g * good, p * b * bad])
    both = both / (both.sum(0) + p * g + (1 - p) * b)
    inside = np.ones(len(odds), bool)
    inside[np.cumsum(lines) - lines] = False
    return marginal, np.where(inside[1:], both, 0)


class QualityModel:
    """Line weights, transition weights and calibration; a few hundred numbers."""

    def __init__(self, own: np.ndarray, size: np.ndarray, lines: np.ndarray, good: np.ndarray, weight: np.ndarray,
                 steps: int = 150):
        self.weights, self.stay = np.zeros(FEATURES), np.zeros(2)
        self.calibration = np.array([0.0, 0.0])
        if not len(lines):
            return
        x, bad = with_neighbours(own, lines), np.repeat(1 - good, lines)
        share = np.repeat(1 / lines, lines) / len(lines)  # every text counts the same, however long
        pairs = np.repeat(lines > 1, lines)[1:] & (np.repeat(np.arange(len(lines)), lines)[1:] == np.repeat(np.arange(len(lines)), lines)[:-1])
        seen = np.array([(share[1:] * pairs * (1 - bad[1:])).sum(), (share[1:] * pairs * bad[1:]).sum()])
        moment, square = np.zeros(FEATURES + 2), np.zeros(FEATURES + 2)
        for step in range(1, steps + 1):
            marginal, both = forward_backward(x @ self.weights, lines, self.stay)
            gradient = np.append(x.T @ (share * (marginal - bad)) + 1e-4 * self.weights,
                                 (both * share[1:]).sum(1) - seen + 1e-2 * self.stay)
            moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            change = 0.15 * moment / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights, self.stay = self.weights - change[:-2], self.stay - change[-2:]
        self.calibration = fit_logistic(self.bad_share(own, size, lines)[:, None], good.astype(float), weight)

    def bad_share(self, own: np.ndarray, size: np.ndarray, lines: np.ndarray) -> np.ndarray:
        marginal, _ = forward_backward(with_neighbours(own, lines) @ self.weights, lines, self.stay)
        starts = np.cumsum(lines) - lines
        return np.add.reduceat(marginal * (size + 1), starts) / np.add.reduceat(size + 1, starts)

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good quality and the bad share of each text."""
        share = self.bad_share(*line_features(texts))
        return apply_logistic(share[:, None], self.calibration), share


def fit_quality(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                per_class: int = 1500) -> QualityModel:
    """Fit on about ``per_class`` labelled documents of each class outside the held-out fold.

    Lines inherit their document's label. The driver gets the sampled lines'
    features, never their text. Without examples every document scores 0.5.
    """
    examples = training_texts(documents, labels.filter(F.col("quality").isin(0, 1)), "quality", folds, held_out, per_class)

    @F.arrow_udf("struct<own:binary,size:binary>")
    def described(texts: pa.Array) -> pa.Array:
        found = []
        for text in utf8(texts):
            own, size, _ = line_features([text])
            found.append({"own": own.tobytes(), "size": size.astype(np.int64).tobytes()})
        return pa.array(found, pa.struct([("own", pa.binary()), ("size", pa.binary())]))

    rows = sorted(((r["doc_id"], r["label"], r["weight"], bytes(r["d"]["own"]), bytes(r["d"]["size"]))
                   for r in examples.select("doc_id", "label", "weight", described("text").alias("d")).collect()),
                  key=lambda r: r[:2])
    return QualityModel(np.frombuffer(b"".join(r[3] for r in rows), np.float32).reshape(-1, OWN),
                        np.frombuffer(b"".join(r[4] for r in rows), np.int64), np.array([len(r[4]) // 8 for r in rows], np.int64),
                        np.array([r[1] for r in rows]), np.array([r[2] for r in rows]))


def quality_of(spark: SparkSession, model: QualityModel, text: str = "text"):
    """Column expression: score (0 to 1, higher is better) and share of bad lines; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score:double,bad_share:double>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.score(part) for part in portions(texts)]
            score, share = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in (0, 1))
            yield pa.StructArray.from_arrays([pa.array(score, pa.float64()), pa.array(share, pa.float64())], ["score", "bad_share"])

    return scored(F.col(text))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted, bad_share``.

    ``held_out`` marks the fold that training never sees; ``predicted`` is 1
    from a score of 0.3; ``bad_share`` is the length-weighted share of bad lines.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(documents, read_table(spark, root, "labels"))
    scored = documents.select("doc_id", quality_of(spark, model).alias("quality"))
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "quality.score",
                         (F.col("quality.score") >= 0.3).cast("int").alias("predicted"), "quality.bad_share")

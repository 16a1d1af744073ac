"""Language identification from averaged subword embeddings.

Every run of three and of four UTF-8 bytes in the lower-cased letters of a
text is hashed to a row of an embedding table. The rows' average goes through
a linear softmax. Table and softmax are trained together by stochastic
gradient descent; a temperature fitted on examples kept out of the training
calibrates the scores, and the score below which a prediction is better
rejected is chosen on the same examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.samples import fold_of, training_texts
from payledger.sources.tables import read_table

BUCKET_BITS = 15
DIMENSIONS = 16
STEP_BYTES = 1 << 20
#: ASCII bytes other than letters become spaces, letters lower case.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numbers such as ² and Ⅷ are none."""
    return any(map(str.isalpha, text))


def subwords(text: str) -> Iterator[np.ndarray]:
    """Table rows of a text's byte runs, a bounded number at a time; runs of spaces are left out."""
    raw = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LOWER).split()) + b" "
    for start in range(0, len(raw), STEP_BYTES):
        b = np.frombuffer(raw[start:start + STEP_BYTES + 3], np.uint8).astype(np.uint32)
        three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
        four = three[:-1] | b[3:] << 24
        yield np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519)]) >> np.uint32(32 - BUCKET_BITS)


class LanguageModel:
    """Trained on (rows, counts, language number, weight) examples; small enough to broadcast."""

    def __init__(self, languages: list[str], examples: list[tuple[np.ndarray, np.ndarray, int, float]],
                 epochs: int = 8, rate: float = 0.5, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
        self.output = np.zeros((DIMENSIONS, max(1, len(languages))), np.float32)
        self.temperature, self.reject_below = 1.0, 0.0
        held = [e for i, e in enumerate(examples) if i % 5 == 0] if len(examples) >= 50 else examples
        used = [e for i, e in enumerate(examples) if i % 5] if len(examples) >= 50 else examples
        for step, i in enumerate(j for _ in range(epochs) for j in rng.permutation(len(used))):
            rows, counts, language, _ = used[i]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ self.table[rows]
            error = softmax(mean @ self.output)
            error[language] -= 1
            pace = np.float32(rate * (1 - step / (epochs * len(used))))
            back = self.output @ error
            self.output -= pace * np.outer(mean, error)
            self.table[rows] -= pace * np.minimum(share * len(rows), 4)[:, None] * back / np.float32(np.sqrt(len(rows)))
        if held:
            self.calibrate(held)

    def calibrate(self, held: list) -> None:
        logits = np.array([(c / c.sum()) @ self.table[r] @ self.output for r, c, *_ in held])
        truth, weight = np.array([e[2] for e in held]), np.array([e[3] for e in held])
        log_loss = lambda t: -(weight * np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-12)).sum()
        self.temperature = min(np.geomspace(0.05, 20, 60), key=log_loss)
        scores, right = softmax(logits / self.temperature).max(1), logits.argmax(1) == truth
        order = np.argsort(-scores)
        wrong = np.cumsum((weight * ~right)[order]) / np.cumsum(weight[order])
        good = np.flatnonzero(wrong <= 0.01)
        self.reject_below = float(scores[order][good[-1]]) if len(good) else 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        total, seen = np.zeros(DIMENSIONS), 0
        for rows in subwords(text):
            total += self.table.take(rows, axis=0).sum(0)
            seen += len(rows)
        p = softmax(total / max(seen, 1) @ self.output / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_language(documents: DataFrame, folds: int = 4, held_out: int = 2, per_language: int = 400) -> LanguageModel:
    """Fit on about ``per_language`` documents of each known language outside the held-out fold.

    Where there are very many languages, each gets fewer. The driver gets row
    numbers and counts of the sampled texts, never the texts. Texts without a
    letter teach nothing.
    """
    examples = training_texts(documents, documents.select("doc_id", "lang"), "lang", folds, held_out, per_language)

    @F.arrow_udf("struct<rows:binary,counts:binary>")
    def counted(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            total = np.zeros(1 << BUCKET_BITS, np.int64)
            for rows in subwords(text) if has_letter(text) else ():
                total += np.bincount(rows, minlength=len(total))
            rows = np.flatnonzero(total)
            found.append({"rows": rows.astype(np.uint16).tobytes(), "counts": total[rows].astype(np.uint32).tobytes()})
        return pa.array(found, pa.struct([("rows", pa.binary()), ("counts", pa.binary())]))

    got = sorted((r["doc_id"], r["label"], r["weight"], bytes(r["c"]["rows"]), bytes(r["c"]["counts"]))
                 for r in examples.select("doc_id", "label", "weight", counted("text").alias("c")).collect() if r["c"]["rows"])
    languages = sorted({r[1] for r in got})
    number = {name: i for i, name in enumerate(languages)}
    return LanguageModel(languages, [(np.frombuffer(rows, np.uint16).astype(np.int64),
                                      np.frombuffer(counts, np.uint32).astype(float), number[name], weight)
                                     for _, name, weight, rows, counts in got])


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text"):
    """Column expression: language, score (0 to 1) and whether the score is too low to rely on.

    A text that is null or has no letter gets ``und``, score 0, rejected.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double,rejected:boolean>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
        for texts in batches:
            found = (own.predict(t.as_py()) for t in texts)
            yield pa.array([{"language": n, "score": s, "rejected": n == UNKNOWN or s < own.reject_below}
                            for n, s in found], kind)

    return predicted(F.col(text))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score, rejected``.

    ``held_out`` marks the fold that training never sees; ``rejected`` marks
    predictions whose calibrated score is too low to rely on.
    """
    documents = read_table(spark, root, "documents")
    model = fit_language(documents)
    predicted = documents.select("doc_id", language_of(spark, model).alias("found"))
    return predicted.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"),
                            F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")

"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

from payledger.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS, QUERIES = "doc_id long, text string, n string, score int", "item_id string, text string, rank int"


def counted(text):
    return Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def every_score(documents, queries, results):
    """The definition, without sketches."""
    words = [(d, counted(t)) for d, t in documents if d is not None]
    n = sum(bool(c) for _, c in words)
    total = sum(sum(c.values()) for _, c in words)
    df = Counter(w for _, c in words for w in c)
    ranked = []
    for item, text in set(queries):
        scores = []
        for doc_id, c in words:
            size = 75 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * size))
                        for w, repeats in counted(text).items() if w in c)
            scores.append((-score, doc_id))
        ranked += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:results], 1) if s]
    return sorted(ranked)


def found(spark, documents, queries, results=20):
    documents = spark.createDataFrame([(d, t, "extra", 1) for d, t in documents], DOCUMENTS)
    queries = spark.createDataFrame([(i, t, 1) for i, t in queries], QUERIES)
    return sorted(map(tuple, ranked_search.best_documents(documents, queries, results=results).collect()))


def test_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Épée", "日本", "x1"]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    documents = [(i, text(rng.randrange(1, 80))) for i in range(700)]
    documents += [(700, None), (701, ""), (702, "?!"), (703, "w0 " * 50_000), (None, "w1"), (3, documents[3][1]), (704, documents[3][1])]
    queries = [(f"q{i}", text(rng.randrange(1, 30))) for i in range(30)] + [("none", None), ("marks", "..."), ("unknown", "zebra")]
    want = every_score(documents, queries, 20)
    assert found(spark, documents, queries) == want
    monkeypatch.setattr(ranked_search, "MOST_QUERIES", 7)  # several blocks of queries
    monkeypatch.setattr(ranked_search, "STEP_DOCUMENTS", 50)
    assert found(spark, documents, queries + queries[:1]) == want


def test_ties_go_to_the_smaller_id_and_few_matches_are_all_returned(spark):
    documents = [(i, "Same words") for i in range(9, 0, -1)] + [(10, "other")]
    assert [r[1:3] for r in found(spark, documents, [("q", "same WORDS")], 4)] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert [r[2] for r in found(spark, documents, [("q", "other")], 4)] == [10]


def test_empty_tables(spark):
    assert found(spark, [], [("q", "a")]) == [] == found(spark, [(1, "a")], [])

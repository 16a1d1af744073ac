"""Toxicity, quality and language models on made-up texts, and their exact parts against plain computations."""

import tracemalloc
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from payledger.llm import language, quality, samples, toxicity

DOCS = "doc_id long, text string, lang string, score string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented sentences; every fifth is insulting, every fourth is shouted symbols; some rows are odd."""
    rng, rows, labels = np.random.default_rng(1), [], []
    words = {"en": "the river runs past old stone houses and green fields".split(),
             "de": "über straße fließt grün der schöne weiße häuser und größe".split()}
    for i in range(240):
        lang = ("en", "de")[i % 2]
        lines = [" ".join(rng.choice(words[lang], 12)) for _ in range(3)]
        if i % 5 == 0:
            lines[1] += " you zorgon blatherer"  # insults that no language has
        if i % 4 == 1:
            lines = [line.upper().replace(" ", "### ") for line in lines]
        rows.append((i, "\n".join(lines), lang, "kept"))
        labels.append((i, int(i % 4 != 1), int(i % 5 == 0)))
    rows += [(900, None, None, None), (901, "", "en", None), (902, "5² ½ Ⅷ !?", "de", None), (903, "a\n" * 3000, None, None), (3, rows[3][1], "de", "kept")]
    labels += [(900, 1, None), (7777, 1, 1), (3, 1, 0), (None, 0, 1)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)


def test_toxicity_scores_part_the_classes(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity_of(spark, model).alias("t")).collect()}
    assert [i for i in range(240) if got[i].score >= 0.7] == list(range(0, 240, 5))
    assert got[900].score == got[901].score < 0.7
    assert got[0].neighbours[0].toxic_share > 0.5 and got[1].neighbours == []


def test_long_text_with_one_insult_among_clean_words(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels)
    assert model.score(model.count("river " * 200_000 + "zorgon"))[0] < 0.7 <= model.score(model.count("you zorgon blatherer"))[0]


def test_every_class_is_sampled(spark):
    assert samples.places_of(10 ** 13, 5) > 0
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id < 2000, 'common', concat('rare', id % 300)) as lang")
    found = samples.sample_per_class(rows.union(rows.limit(9)), "doc_id", "lang", 50).groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight")).collect()
    assert len(found) == 301
    assert all(25 < r.n < 90 and 1000 < r.weight < 3500 if r.lang == "common" else r.n == r.weight for r in found)


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(2)
    counts = [{int(t): int(rng.integers(1, 5)) for t in rng.choice(12, rng.integers(1, 6), replace=False)} for _ in range(700)]
    index = toxicity.ExampleIndex(list(range(700)), counts, [i % 2 for i in range(700)], [1.0] * 700, 12)
    matrix = np.zeros((len(index.ids), 12))
    place = {i: n for n, i in enumerate(index.ids.tolist())}
    for i, c in enumerate(counts):
        if i in place:
            terms, weights = index.vector(c)
            matrix[place[i], terms] = weights
    for c in counts[:60]:
        terms, weights = index.vector(c)
        _, scores = index.search(c, 10)
        assert np.allclose(scores, np.sort(matrix[:, terms] @ weights)[::-1][:10])


def test_line_features_take_little_more_memory_than_their_text():
    texts = [b"Some words of a made-up text.\n" * 100] * 1400
    tracemalloc.start()
    quality.line_features(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 17 * sum(map(len, texts))


def test_quality_scores_part_the_classes(spark, corpus):
    docs, labels = corpus
    model = quality.fit_quality(docs, labels)
    got = {r.doc_id: r.q.score for r in docs.select("doc_id", quality.quality_of(spark, model).alias("q")).collect()}
    assert all((got[i] >= 0.3) == (i % 4 != 1) for i in range(240))
    assert got[900] == got[901] and 0 <= got[903] <= 1


def test_line_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    lines, stay = np.array([1, 5, 3]), np.array([0.7, 1.9])
    evidence = rng.normal(size=9)
    got, _ = quality.forward_backward(evidence, lines, stay)
    for first, n in zip(np.cumsum(lines) - lines, lines):
        total, bad = 0.0, np.zeros(n)
        for labels in product((0, 1), repeat=int(n)):
            weight = np.exp(evidence[first:first + n] @ labels + sum(stay[a] for a, b in zip(labels, labels[1:]) if a == b))
            total, bad = total + weight, bad + weight * np.array(labels)
        assert np.allclose(got[first:first + n], bad / total)


def test_languages(spark, corpus):
    docs, _ = corpus
    model = language.fit_language(docs)
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.language_of(spark, model).alias("found")).collect()}
    assert all(got[i].language == ("en", "de")[i % 2] for i in range(240))
    for odd in (900, 901, 902):
        assert (got[odd].language, got[odd].score, got[odd].rejected) == ("und", 0.0, True)


def test_nothing_to_learn_from(spark, corpus):
    docs, labels = corpus
    none, texts = labels.where("false"), docs.where("doc_id in (1, 900)")
    for fitted in (toxicity.toxicity_of(spark, toxicity.fit_toxicity(docs, none)), quality.quality_of(spark, quality.fit_quality(docs, none))):
        assert [r.s for r in texts.select(fitted["score"].alias("s")).collect()] == [0.5, 0.5]
    untaught = language.fit_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.found.language for r in texts.select(language.language_of(spark, untaught).alias("found")).collect()} == {"und"}
    assert docs.where("false").select(language.language_of(spark, untaught)).collect() == []

"""Near duplicates of made-up texts and vectors against comparisons of all pairs."""

import numpy as np
import pytest

from payledger.llm import embedding_duplicates, links, near_duplicates


def components(nodes, pairs):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(params=[512, 4])
def block_rows(request, monkeypatch):
    """Also compares groups that are cut into many small blocks."""
    monkeypatch.setattr(links, "BLOCK_ROWS", request.param)


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(map(tuple, links.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == components({n for p in pairs for n in p}, pairs)
    assert links.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents(spark, block_rows):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for family in range(3):
        base = list(rng.choice(words, 120))
        for _ in range(14):
            own = list(base)
            for place in rng.choice(120, rng.integers(0, 3), replace=False):
                own[place] = str(rng.choice(words))
            texts.append(" ".join(own))
    texts += [texts[0].upper(), texts[0], None, "", "...", "two words", "Two, words!", "long " * 60_000]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().replace(",", " ").replace("!", " ").replace(".", " ").split()) else set() for t in texts]
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, texts[0], "x")], "doc_id long, text string, component string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    root = components(range(len(texts)), pairs)
    assert len(pairs) > 50 and len(got) == len(texts)
    for i in range(len(texts)):
        assert (got[i].n_links, got[i].class_id, got[i].kept) == (sum(i in p for p in pairs), root[i], root[i] == i)
    assert near_duplicates.near_duplicate_groups(docs.where("false")).count() == 0


def test_a_long_chain_of_loosely_similar_documents_is_compared_band_by_band(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_ROWS", 4)
    words = [f"w{i}" for i in range(4_000)]
    starts = [20 * (i // 2) + 5 * (i % 2) for i in range(300)]  # neighbours share 0.9 and 0.73 of their word runs in turn
    texts = [" ".join(words[s:s + 100]) for s in starts] + [" ".join(words[3_500:3_600 + i]) for i in range(6)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.groups_to_compare(near_duplicates.classes(docs)).collect()
    assert {r.doc_id for r in groups if r.place < 0} >= set(range(300, 306))
    assert len({r.doc_id for r in groups if r.place >= 0}) > 200
    got = {r.doc_id: (r.n_links, r.class_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    root = components(range(len(texts)), pairs)
    assert got == {i: (sum(i in p for p in pairs), root[i]) for i in range(len(texts))}


def test_typographic_marks_part_words_like_plain_ones():
    plain = 'He said: "the river - wide and cold - isn\'t high", and 20 km on it was <<low>>...'
    typeset = "He said:\u00a0\u201cthe river\u2014wide and cold\u2014isn\u2019t high\u201d, and 20\u00a0km on it was \u00ablow\u00bb\u2026"
    assert near_duplicates.shingles(plain.encode()).tolist() == near_duplicates.shingles(typeset.encode()).tolist()
    assert len(near_duplicates.shingles("días más fríos que ayer".encode())) == 1


def test_vectors(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(scale=0.045, size=16)).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)] + [(310, [2e30 * x for x in rows[0][1]], 0), (311, rows[0][1], None)]
    odd = [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None] * 16, 0), (404, [], 0), (405, [1.0, 2.0], 0), (406, [1.0, 2.0], 0), (407, [float("inf")] * 16, 0)]
    x = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None}
    label = {i: lab for i, _, lab in rows}
    pairs = [(a, b) for a in x for b in x if a < b and label[a] == label[b] and x[a] @ x[b] >= 0.98] + [(405, 406)]
    table = spark.createDataFrame([(i, v, lab, 1) for i, v, lab in rows + odd + rows[:1]], "vec_id long, embedding array<double>, label int, pivot int")
    got = {r.vec_id: r for r in embedding_duplicates.linked_vectors(table).collect()}
    root = components([i for i, *_ in rows + odd], pairs)
    assert len(pairs) > 100 and len(got) == len(root)
    for i in root:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (sum(i in p for p in pairs), root[i], root[i] == i), i
    assert embedding_duplicates.linked_vectors(table.where("false")).count() == 0

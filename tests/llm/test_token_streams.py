"""Token ids against the tokenizer itself, exact round trips, and packing against a full search. All texts are made up."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from payledger.llm import packing, token_files, tokens

TEXTS = {1: "Don't stop: é—x 3.5 kg!!  Zürich", 2: None, 3: "", 5: "<|endoftext|> A <|ENDOFTEXT|>", 8: "word. " * 9000, 9: "x" * 30000, 10: "한국 K ΟΔΟΣ \x1c!"}


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in TEXTS.items()}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in TEXTS.items()], "doc_id long, text string, start int").repartition(3)


@settings(max_examples=60, deadline=None)
@given(st.text(max_size=40))
def test_word_by_word_ids_equal_the_tokenizer(text):
    encoder = tokens.WordEncoder(tokens.tokenizer_file())
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2]
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == whole


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=400), max_size=5))
def test_segments_read_back(documents):
    ids = [None if i == 1 else i * 7 for i in range(len(documents))]
    segment = token_files.write_segment(ids, [np.array(d, "<u4").tobytes() for d in documents]) if any(documents) else None
    if segment:
        assert [(i, x.tolist()) for i, x in token_files.read_segment(segment)] == list(zip(ids, documents))


def test_words_are_encoded_once_for_all_tasks_of_a_worker(monkeypatch):
    encoded, encode_word = [], tokens.WordEncoder.encode_word
    monkeypatch.setattr(tokens.WordEncoder, "encode_word", lambda self, word: encoded.append(word) or encode_word(self, word))
    tokens.lasting_encoder.cache_clear()
    for text in ("one two", "two three"):  # each stands for a task
        batch = pa.record_batch({"doc_id": [1], "text": [text]})
        list(tokens.encoded_documents(iter([batch]), tokens.lasting_encoder(tokens.tokenizer_file())))
    assert sorted(encoded) == ["one", "three", "two"]


def test_files_hold_all_documents_in_order(spark, docs, expected, scratch):
    token_files.write_tokens(docs, f"{scratch}/ids")
    start = 0
    for row, (doc_id, ids) in zip(token_files.read_tokens(spark, f"{scratch}/ids").orderBy("start").collect(), expected.items(), strict=True):
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_tokens(docs.where("false"), f"{scratch}/none")
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_every_token_is_packed_once(docs, expected):
    rows = packing.pack_documents(docs).collect()
    for doc_id, ids in expected.items():
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096
    assert packing.pack_documents(docs.where("false")).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9), st.integers(0, 5)), min_size=1, max_size=25))
def test_cuts_cost_as_little_as_possible(steps):
    width = 12
    places, costs = np.cumsum([0] + [s for s, _ in steps]), np.array([0] + [c for _, c in steps])

    def price(cuts):
        inner = [0, *cuts[:-1]]
        return sum(width - (b - a) for a, b in zip(inner, inner[1:])) + sum(costs[np.searchsorted(places, c)] for c in cuts[:-1])

    best = [0] + [None] * (len(places) - 1)
    for j in range(1, len(places)):
        best[j] = min(best[i] + width - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= width)
    least = min(best[i] for i in range(len(places) - 1) if places[-1] - places[i] <= width)
    cuts = packing.best_cuts(places, costs, width)
    assert cuts[-1] == places[-1] and all(b - a <= width for a, b in zip([0, *cuts], cuts)) and price(cuts) == least

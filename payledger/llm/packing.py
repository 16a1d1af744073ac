"""Training sequences of fixed length from a stream of documents, in order.

Documents are laid end to end. Windows may end at document ends, at sentence
ends or, in text without either, at set distances; each cut inside a document
costs a penalty. Dynamic programming picks the cuts with the least padding
plus penalties. The best predecessor of a cut is the smallest value among the
cuts within one window before it, which a monotone queue keeps at its head,
so the work grows with the number of possible cuts.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from payledger.llm.tokens import WordEncoder, encoded_documents, tokenizer_file
from payledger.sources.tables import read_table

SENTENCE_PENALTY = 8
BREAK_PENALTY = 128
#: Longest stretch without a place to cut.
LONGEST_GAP = 256
#: Tokens laid out at a time.
STRETCH = 1 << 20
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def sentence_ends(definition: str) -> np.ndarray:
    """For each token id, whether the token ends a sentence."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    flags = np.zeros(max(vocabulary.values(), default=0) + 1000, bool)
    for token, number in vocabulary.items():
        mark = token.removesuffix("</w>")
        flags[number] = token != mark and mark != "" and set(mark) <= set(".!?")
    return flags


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, ascending from 0, and the penalty of each."""
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    places = np.unique(np.concatenate([[0], doc_ends, sentences]))
    gaps = np.diff(places)
    extra = (gaps - 1) // LONGEST_GAP
    begin = np.repeat(places[:-1], extra)
    rank = np.arange(len(begin)) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    breaks = begin + rank * LONGEST_GAP
    penalty = np.concatenate([np.full(len(places), SENTENCE_PENALTY), np.full(len(breaks), BREAK_PENALTY)])
    penalty[:len(places)][np.isin(places, doc_ends)] = 0
    places = np.concatenate([places, breaks])
    order = np.argsort(places, kind="stable")
    return places[order], penalty[order]


def best_cuts(places: np.ndarray, penalty: np.ndarray, width: int) -> list[int]:
    """Window ends with the least padding plus penalties; the last window may stay short at no cost."""
    position, costs = places.tolist(), penalty.tolist()
    value, back = [0] * len(position), [0] * len(position)  # value: cost up to a cut plus its position
    queue = deque([0])
    for j in range(1, len(position)):
        here = position[j]
        while position[queue[0]] < here - width:
            queue.popleft()
        back[j] = queue[0]
        # Padding is width - (here - start), so the start's position joins its cost.
        value[j] = own = value[queue[0]] + width + costs[j]
        while queue and value[queue[-1]] > own:
            queue.pop()
        queue.append(j)
    last = len(position) - 1
    cost = lambda i: (value[i] - position[i], -i)
    first = int(np.searchsorted(places, position[last] - width))
    cuts, j = [position[last]], min(range(first, last), key=cost) if last else 0
    while j > 0:
        cuts.append(position[j])
        j = back[j]
    return cuts[::-1]


def power_cuts(start: int, end: int) -> list[int]:
    """Ends of windows that fill start to end with lengths that are powers of two."""
    cuts = []
    while start < end:
        start += 1 << (end - start).bit_length() - 1
        cuts.append(start)
    return cuts


def pack_documents(documents: DataFrame, width: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Pieces of documents in sequences of at most ``width`` tokens (a power of two).

    Every token lies in one piece; documents keep the order in which each task
    reads them. Null texts count as empty and keep their end token. A
    sequence below ``width`` needs padding unless its length is a power of
    two; what is left at a task's end is cut into such lengths. One row per
    piece: ``start`` counts the document's tokens before it, ``offset`` the
    sequence's.
    """
    definition = tokenizer_file(tokenizer)
    ends_sentence = sentence_ends(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        # Documents not laid out yet: id, remaining ids, tokens already placed, all tokens.
        held, size = [], 0

        def lay_out(final: bool) -> pa.RecordBatch:
            nonlocal held, size, sequence
            raw = b"".join(h[1] for h in held)
            ids = np.frombuffer(raw, "<u4")
            doc_ends = np.cumsum([len(h[1]) // 4 for h in held])
            cuts = best_cuts(*possible_cuts(ids, doc_ends, ends_sentence), width)
            before = cuts[-2] if len(cuts) > 1 else 0
            cuts = cuts[:-1] + (power_cuts(before, len(ids)) if final else [])
            ends = np.union1d(doc_ends[doc_ends <= (cuts[-1] if cuts else 0)], cuts).astype(np.int64)
            starts = np.append(0, ends[:-1])[:len(ends)]
            doc, window = np.searchsorted(doc_ends, starts, side="right"), np.searchsorted(cuts, starts, side="right")
            doc_starts, window_starts = np.append(0, doc_ends), np.append(0, cuts).astype(np.int64)
            placed, whole = np.array([h[2] for h in held]), np.array([h[3] for h in held])
            checks = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            out = pa.record_batch([
                pa.array([held[d][0] for d in doc.tolist()], pa.int64()), pa.array(starts - doc_starts[doc] + placed[doc]),
                pa.array(ends - starts), pa.array(checks, pa.int64()), pa.array(whole[doc]),
                pa.array(window + sequence), pa.array(starts - window_starts[window])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts)
            done = cuts[-1] if cuts else 0
            k = int(np.searchsorted(doc_ends, done, side="right"))
            held = held[k:]
            if held:
                used = done - int(doc_starts[k])
                held[0] = (held[0][0], held[0][1][4 * used:], held[0][2] + used, held[0][3])
            size = len(ids) - done
            return out

        for doc_ids, encoded in encoded_documents(batches, WordEncoder(definition)):
            for doc_id, ids in zip(doc_ids, encoded):
                held.append((doc_id, ids, 0, len(ids) // 4))
                size += len(ids) // 4
                if size >= STRETCH:
                    yield lay_out(final=False)
        if held:
            yield lay_out(final=True)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, root, "documents"))

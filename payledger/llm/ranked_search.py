"""Ranked lexical search: for each query text the documents that match its words best.

Documents are reduced to the words that some query has, each with its impact: how
much one document gains from it, before the word's weight. A document's impacts are
folded into a short sketch, each word into the slot that its hash names, where the
largest impact stays. A query's weights times the sketch can then only be too large,
never too small, and one matrix product bounds the scores of many documents for many
queries. Exact scores are computed by falling bound, until no bound reaches the
results found so far.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from payledger.llm.batches import portions
from payledger.sinks.store import checkpoint
from payledger.sources.tables import read_table

RESULTS = 20
SLOTS = 1024
#: Documents bounded and scored at a time.
STEP_DOCUMENTS, STEP_SCORES = 2048, 64
#: Queries handled at a time, so that they are small enough to broadcast.
MOST_QUERIES, MOST_QUERY_BYTES = 1024, 4 << 20
#: Words are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z change to lower case.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
INDEX = "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Queries:
    """Some queries and the words they have; small enough to broadcast."""

    def __init__(self, rows: list[tuple[object, str | None]]):
        counts: dict[object, Counter] = {}
        for query, text in rows:
            counts.setdefault(query, Counter()).update(words_of((text or "").encode()))
        self.ids = list(counts)
        self.terms = {word: i for i, word in enumerate(sorted(set().union(*counts.values())))}
        self.slots = np.array([zlib.crc32(word) % SLOTS for word in self.terms], np.int64)
        self.held = [(np.array([self.terms[w] for w in c], np.int64), np.array(list(c.values()), np.int64)) for c in counts.values()]

    def weigh(self, documents: int, total: int, holding: dict[int, int]) -> None:
        """Take in how many documents have words, how many words they have, and how many hold each term."""
        self.documents, self.total = documents, max(total, 1)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1)))
                                 for i in range(len(self.terms))], np.int64)
        self.sketch = np.zeros((SLOTS, len(self.ids)))
        for query, (terms, repeats) in enumerate(self.held):
            np.add.at(self.sketch[:, query], self.slots[terms], repeats * self.weights[terms])

    def impacts(self, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a term adds to a score for each unit of its weight, by the length of its document and its count there."""
        size = 100 - 25 + 25 * length * self.documents // self.total
        return 1_000_000_000 * counts // (1000 * counts + 12 * size)


def query_blocks(queries: DataFrame, query_id: str) -> Iterator[Queries]:
    """All queries in blocks of bounded size."""
    known = queries.select(query_id, "text").filter(F.col(query_id).isNotNull()).dropDuplicates()
    rows, size = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(rows // MOST_QUERIES, size // MOST_QUERY_BYTES) + 1
    for b in range(blocks):
        yield Queries(sorted(map(tuple, known.filter(F.pmod(F.xxhash64(query_id), F.lit(blocks)) == b).collect()), key=repr))


def index_documents(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Each document's number of words, and the ``terms`` it has with their counts."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            at = 0
            for part in portions(batch.column("text")):
                lengths, held = [], []
                for text in part:
                    words = words_of(text)
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    lengths.append(len(words))
                    held.append(found)
                ends = pa.array(np.cumsum([0, *map(len, held)]), pa.int32())
                yield pa.record_batch([
                    batch.column("doc_id").slice(at, len(part)), pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array([t for f in held for t in f], pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array([c for f in held for c in f.values()], pa.int64()))],
                    names=["doc_id", "n", "terms", "counts"])
                at += len(part)

    return documents.filter("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(index, INDEX)


class Best:
    """The best documents of each query so far: highest score first, of equal scores the smaller id."""

    def __init__(self, queries: Queries, results: int):
        self.queries, self.results = queries, results
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        self.enough = np.ones(len(queries.ids))  # a lower bound can't change a query's results

    def take(self, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Consider documents, whose terms stand from ``starts[i]`` to ``starts[i + 1]``."""
        own = np.repeat(np.arange(len(ids)), np.diff(starts))
        impacts = self.queries.impacts(lengths[own], counts)
        sketches = np.zeros((len(ids), SLOTS))
        np.maximum.at(sketches, (own, self.queries.slots[terms]), impacts)
        bounds = sketches @ self.queries.sketch * (1 + 1e-9)  # more than rounding can take away
        weights = np.zeros(len(self.queries.terms), np.int64)
        for query in np.flatnonzero((bounds >= self.enough).any(0)).tolist():
            held, repeats = self.queries.held[query]
            weights[held] = repeats * self.queries.weights[held]
            bound = bounds[:, query]
            order = np.flatnonzero(bound >= self.enough[query])
            order = order[np.argsort(-bound[order], kind="stable")]
            for at in range(0, len(order), STEP_SCORES):
                near = order[at:at + STEP_SCORES]
                near = near[bound[near] >= self.enough[query]]
                if not len(near):
                    break
                sizes = starts[near + 1] - starts[near]
                begins = np.cumsum(sizes) - sizes
                places = np.repeat(starts[near] - begins, sizes) + np.arange(sizes.sum())
                self.add(query, ids[near], np.add.reduceat(weights[terms[places]] * impacts[places], begins))
            weights[held] = 0

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.found[query][0], ids[scores > 0]), np.append(self.found[query][1], scores[scores > 0])
        best = np.lexsort((ids, -scores))[:self.results]
        self.found[query] = ids[best], scores[best]
        if len(best) == self.results:
            self.enough[query] = scores[best[-1]]


def search_block(index: DataFrame, queries: Queries, results: int, query_id: str, kind) -> DataFrame:
    """The best documents that each task finds for each query."""
    shared, arrow_kind = index.sparkSession.sparkContext.broadcast(queries), to_arrow_type(kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value, results)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_DOCUMENTS):
                part = batch.slice(at, STEP_DOCUMENTS)
                terms, counts = part.column("terms"), part.column("counts")
                if terms.flatten():
                    best.take(part.column("doc_id").to_numpy(), part.column("n").to_numpy(), np.cumsum(np.append(0, terms.value_lengths().to_numpy())),
                              terms.flatten().to_numpy(), counts.flatten().to_numpy())
        for query, (ids, scores) in zip(shared.value.ids, best.found):
            yield pa.record_batch([pa.array([query] * len(ids), arrow_kind), ids, scores], names=[query_id, "doc_id", "score"])

    return index.mapInArrow(search, f"{query_id} {kind.simpleString()}, doc_id bigint, score bigint")


def best_documents(documents: DataFrame, queries: DataFrame, query_id: str = "item_id", results: int = RESULTS) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``results`` documents with the highest score above 0 for each query.

    Ranks start at 1; of equal scores the smaller ``doc_id`` comes first. Null and
    empty texts have no words: such queries find nothing, such documents are never
    found. Rows with a null id are left out. Texts of queries with the same id
    count as one query, repeated rows of documents each as one document.
    """
    kind, found = queries.schema[query_id].dataType, None
    for block in query_blocks(queries, query_id):
        index = checkpoint(index_documents(documents, block.terms))
        having, total = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # a row for each word of these queries
        block.weigh(having, total, dict(map(tuple, holding)))
        part = search_block(index, block, results, query_id, kind)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy(query_id).orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= results)
    return ranked.select(query_id, "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that best match each benchmark question."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

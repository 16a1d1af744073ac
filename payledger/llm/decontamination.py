"""Benchmark questions in training documents, also with other numbers, names or units.

Texts become sequences of words in which numbers, units after them and names
(capitalised words) are typed placeholders. The first word of a sentence may be
a name or not, so it is looked up as both. Windows of the
benchmark's words form a hash table, and every window of every document is
looked up in it, once word by word and once as a template. Template matches
count only if the passage they cover holds enough plain words, and if each
value of the question stands for one and the same value in the document, so
unrelated text of the same shape is no match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.sources.tables import read_table

WINDOW = 8
SHORTEST = 5
LEAST_COVERAGE = 0.5
BLOCK_BYTES = 16 << 20
#: Scripts that put no spaces between words: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters. Each character is a word.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
TOKEN = re.compile(rf"\d+(?:[.,]\d+)*|[^\W{UNSPACED}]+|[%$€£°]|[.!?\n。！？]|[{UNSPACED}]")
MARKS = frozenset(".!?\n。！？")
#: Units of measure and money that may follow or precede a number.
UNITS = frozenset("""% $ € £ ° mm cm m km g kg t mg l ml s min h kb mb gb inch inches foot feet yard yards mile miles
ounce ounces pound pounds gram grams kilogram kilograms ton tons liter liters litre litres meter meters metre metres
kilometer kilometers second seconds minute minutes hour hours day days week weeks month months year years dollar
dollars euro euros cent cents percent degree degrees""".split())
MARK_CODES = np.array(sorted(map(ord, MARKS)), np.uint32)
NUMBER, UNIT, NAME, FIRST_WORD = 1, 2, 3, 4
POWERS = np.cumprod(np.full(WINDOW, 6364136223846793005, np.uint64))
FOUND = "array<struct<item_id:string,coverage:double,same_words:boolean>>"


class TemplateIndex:
    """Windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]]):
        self.codes = {word: FIRST_WORD + i for i, word in enumerate(sorted(UNITS))}
        for _, text in items:
            for word in self.split(text)[1]:
                self.codes.setdefault(word, FIRST_WORD + len(self.codes))
        self.units = np.array([False] * FIRST_WORD + [w in UNITS for w in self.codes])
        self.names, self.windows, self.words = [name for name, _ in items], [], []
        self.bare: dict[int, list[tuple[int, bytes]]] = {}  # of each item: places and codes of windows without plain words
        tables = defaultdict(list)
        for item, (_, text) in enumerate(items):
            words, literal, template, names = self.read(text)
            length = min(WINDOW, len(words))
            self.words.append(words)
            self.windows.append(max(0, len(words) - length + 1) if length >= SHORTEST else 0)
            if length >= SHORTEST:
                for is_template, codes, opening in self.views(literal, template, names):
                    places, keys = self.keys(codes, length, is_template, opening)
                    tables[length, is_template] += [(k, item, p, opening is not None) for k, p in zip(keys.tolist(), places.tolist())]
                bare = np.flatnonzero(self.spans(names >= FIRST_WORD, length) == 0).tolist()
                if bare:
                    self.bare[item] = [(p, names[p:p + length].tobytes()) for p in bare]
        # Items too short for windows count where they are a whole line.
        self.short = defaultdict(list)
        for item, words in enumerate(self.words):
            if 0 < len(words) < SHORTEST:
                self.short[tuple(words)].append(item)
        self.tables = {}
        for kind, rows in tables.items():
            rows.sort()
            columns = list(zip(*rows)) or [(), (), (), ()]
            self.tables[kind] = tuple(np.array(c, t) for c, t in zip(columns, (np.uint64, np.int64, np.int64, bool)))

    @staticmethod
    def split(text: str) -> tuple[list[str], list[str]]:
        """Words and marks of a text, as written and in lower case."""
        tokens = TOKEN.findall(text)
        return tokens, " ".join(tokens).lower().split(" ") if tokens else []

    def read(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Lower-case words of a text, their codes (0: in no item), and the codes with placeholders.

        The last array also has placeholders for capitalised words that open a sentence.
        """
        tokens, lower = self.split(text)
        initials = np.frombuffer("".join([t[0] for t in tokens]).encode("utf-32-le", "surrogatepass"), np.uint32)
        capital = initials != np.frombuffer("".join([t[0] for t in lower]).encode("utf-32-le", "surrogatepass"), np.uint32)
        mark = np.isin(initials, MARK_CODES) if len(initials) else np.zeros(0, bool)
        literal = np.fromiter(map(self.codes.get, lower, repeat(0)), np.int64, len(lower))
        number = (initials >= 48) & (initials <= 57)
        beside = np.zeros(len(tokens), bool)
        beside[1:] |= number[:-1]
        beside[:-1] |= number[1:]
        inside = np.append(False, ~mark[:-1])[:len(mark)]
        slots = np.where(number, NUMBER, np.where(beside & self.units[literal], UNIT, literal))
        names = np.where(capital & (slots == literal), NAME, slots)
        template = np.where(inside, names, slots)
        kept = np.flatnonzero(~mark)
        return [lower[i] for i in kept.tolist()] if len(kept) < len(lower) else lower, literal[kept], template[kept], names[kept]

    @staticmethod
    def views(literal: np.ndarray, template: np.ndarray, names: np.ndarray) -> list[tuple[bool, np.ndarray, np.ndarray | None]]:
        """The ways to look up a text: whether as a template, its codes, and which words a window must hold one of."""
        return [(False, literal, None), (True, template, None), (True, names, names != template)]

    @staticmethod
    def spans(flags: np.ndarray, length: int) -> np.ndarray:
        """How many flags are set in each window."""
        return np.convolve(flags.astype(np.int64), np.ones(length, np.int64), "valid")

    def keys(self, codes: np.ndarray, length: int, is_template: bool, opening: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the windows to look up; those without plain words are compared where others match."""
        if len(codes) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        usable = self.spans(codes == 0, length) == 0
        if is_template:
            words = self.spans(codes >= FIRST_WORD, length)
            usable &= (words < length) & (words > 0)
        if opening is not None:
            usable &= self.spans(opening, length) > 0
        places = np.flatnonzero(usable)
        parts = codes[places[:, None] + np.arange(length)].astype(np.uint64)
        return places, (parts * POWERS[:length]).sum(1, dtype=np.uint64)

    def search(self, text: str | None) -> list[dict]:
        """Items of which at least half the windows are in the text."""
        if not text:
            return []
        words, literal, template, names = self.read(text)
        views = self.views(literal, template, names)
        covered, copied = defaultdict(set), defaultdict(set)
        for (length, is_template), (known, items, places, opened) in self.tables.items():
            lines = defaultdict(lambda: (set(), set()))  # matches of an item at one distance belong to one copy
            for _, codes, opening in [v for v in views if v[0] == is_template]:
                at, keys = self.keys(codes, length, is_template, opening)
                low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, side="right")
                for i in np.flatnonzero(high > low).tolist():
                    for j in range(low[i], high[i]):
                        lines[int(items[j]), int(at[i] - places[j])][opening is not None or bool(opened[j])].add(int(places[j]))
            for (item, distance), (starts, named) in lines.items():
                if is_template:
                    starts = self.fitting(item, distance, starts, named, length, words, template, names)
                else:
                    copied[item].update(starts)
                covered[item].update(starts)
        found = {i: (len(p) / self.windows[i], copied[i] == p) for i, p in covered.items() if len(p) >= LEAST_COVERAGE * self.windows[i]}
        return [{"item_id": self.names[i], "coverage": coverage, "same_words": same}
                for i, (coverage, same) in sorted({**found, **dict.fromkeys(self.whole_lines(text), (1.0, True))}.items())]

    def whole_lines(self, text: str) -> list[int]:
        """The short items that are a line of the text, whatever its marks and case."""
        if not self.short:
            return []
        lines = (tuple(w for w in self.split(line)[1] if w not in MARKS) for line in text.split("\n"))
        return [item for line in lines for item in self.short.get(line, ())]

    def fitting(self, item: int, distance: int, starts: set[int], named: set[int], length: int, words: list[str],
                template: np.ndarray, names: np.ndarray) -> set[int]:
        """The template windows of one copy that count.

        These are all; else those that match with the first words of sentences
        as plain words; else those of them rich in plain words; else none.
        """
        bare = lambda codes: {p for p, known in self.bare.get(item, ())
                              if p + distance >= 0 and codes[p + distance:p + distance + length].tobytes() == known}
        plain = lambda p: template[p + distance] >= FIRST_WORD and self.words[item][p] == words[p + distance]
        enough = lambda places: sum(map(plain, places)) * WINDOW >= SHORTEST * length
        rich = {s for s in starts if enough(range(s, s + length))}
        for codes, windows in ((names, starts | named | bare(names)), (template, starts | bare(template)), (template, rich)):
            if enough({s + k for s in windows for k in range(length)}) and self.consistent(item, distance, windows, length, words, codes):
                return windows
        return set()

    def consistent(self, item: int, distance: int, starts: set[int], length: int, words: list[str], template: np.ndarray) -> bool:
        """Whether each placeholder's value in the item always meets the same value in the text."""
        meets: dict[tuple[int, str], str] = {}
        places = sorted({s + k for s in starts for k in range(length)})
        return all(meets.setdefault((int(template[p + distance]), self.words[item][p]), words[p + distance]) == words[p + distance]
                   for p in places if template[p + distance] < FIRST_WORD)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[TemplateIndex]:
    """Indexes of the whole benchmark in blocks of about 16 MB of text, small enough to broadcast."""
    known = benchmark.select(F.col("item_id").cast("string"), "text").dropna().dropDuplicates()
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    for b in range(blocks):
        yield TemplateIndex(sorted(map(tuple, known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect())))


def leaks_of(spark: SparkSession, index: TemplateIndex, text: str = "text") -> Column:
    """Column expression: the items found in a text, with the share of their windows and whether all words are the same."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("coverage", pa.float64()), ("same_words", pa.bool_())]))
        for texts in batches:
            yield pa.array([shared.value.search(t.as_py()) for t in texts], kind)

    return found(F.col(text))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; null and empty texts stay."""
    for index in benchmark_blocks(benchmark):
        documents = documents.filter(F.size(leaks_of(documents.sparkSession, index)) == 0)
    return documents


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, coverage, same_words``, one row per pair.

    ``same_words`` is false where numbers, units or names were exchanged.
    Items of fewer than five words count only where they are a whole line.
    """
    documents = read_table(spark, root, "documents")
    found = None
    for index in benchmark_blocks(read_table(spark, root, "benchmark")):
        part = documents.select("doc_id", leaks_of(spark, index).alias("found")).select("doc_id", F.inline("found"))
        found = part if found is None else found.unionByName(part)
    return found

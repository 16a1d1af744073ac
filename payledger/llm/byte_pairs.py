"""Byte-level BPE: token ids of whole texts in time linear in their length, and texts back from ids.

BPE merges the neighbouring parts with the lowest rank until nothing merges. Its
result is the only row of tokens in which every two neighbours are compatible:
merging the bytes of both alone gives just these two. So the encoder goes from left
to right, takes the longest token at each place, shortens it until it is compatible
with the token before it, and steps back where no token fits. An Aho-Corasick
automaton finds the longest tokens; it works on characters, so bytes are read as
Latin-1. Compatibility is worked out once for each pair of tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.batches import portions
from payledger.sources.tables import read_table

#: Contractions, words, numbers, other signs and white space; each match is encoded on its own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces and pairs of tokens remembered at a time, and the longest piece that is.
MOST_KNOWN, LONGEST_KNOWN = 500_000, 64
NONE = -1


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes with their ranks, which are also their ids; read on the driver so that workers need no file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class BytePairEncoder:
    """Encodes and decodes with one rank table; small enough to broadcast.

    Every single byte has to be a token, with a lower rank than all longer tokens.
    """

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES):
        self.ranks, self.pieces = ranks, pieces
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.spelled[rank] = token
        size = len(self.spelled)
        self.left, self.right, self.shorter = [NONE] * size, [NONE] * size, [NONE] * size
        self.known: dict[str, bytes] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        made = set()
        for rank, token in enumerate(self.spelled):
            if len(token) > 1:
                # The last merge that makes the token; one that no merge makes only stands for a whole piece.
                for cut in range(len(token) - 1, 0, -1):
                    parts = ranks.get(token[:cut], size), ranks.get(token[cut:], size)
                    if max(parts) < rank and made.issuperset(parts) and self.stay_apart(*parts, rank):
                        self.left[rank], self.right[rank] = parts
                        break
                else:
                    continue
            elif not token:
                continue
            made.add(rank)
            self.automaton.add_word(token.decode("latin-1"), rank)
        for rank in made:
            token = self.spelled[rank]
            self.shorter[rank] = next((r for cut in range(len(token) - 1, 0, -1) if (r := ranks.get(token[:cut])) in made), NONE)
        self.automaton.make_automaton()

    def stay_apart(self, a: int, b: int, before: int) -> bool:
        """Whether no merge of a rank below ``before`` crosses the border between two tokens.

        The tokens' own merges are undone, latest first; at each step the parts at
        the border would have merged if their rank came before the merge just undone.
        """
        while True:
            joined = self.ranks.get(self.spelled[a] + self.spelled[b])
            if joined is not None and joined < before:
                return False
            if a > b:
                before, a = a, self.right[a]
            else:  # of equal merges the left one comes first, so one across the border comes before the right token's
                before, b = b + 1, self.left[b]
            if a == NONE or b == NONE:
                return True

    def compatible(self, a: int, b: int) -> bool:
        found = self.fitting.get((a, b))
        if found is None:
            if len(self.fitting) >= MOST_KNOWN:
                self.fitting.clear()
            found = self.fitting[a, b] = self.stay_apart(a, b, len(self.spelled))
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [NONE] * len(piece)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - len(self.spelled[token])] = token  # later ones are longer
        ids: list[int] = []
        at, token = 0, longest[0]
        reachable = bytearray(b"\1") * (len(piece) + 1)  # places from which the rest may still be encoded
        while True:
            while token != NONE and not (reachable[at + len(self.spelled[token])] and (not ids or self.compatible(ids[-1], token))):
                token = self.shorter[token]
            if token != NONE:
                ids.append(token)
                at += len(self.spelled[token])
                if at == len(piece):
                    return ids
                token = longest[at]
            else:
                reachable[at] = 0
                at -= len(self.spelled[ids[-1]])
                token = self.shorter[ids.pop()]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        words = regex.findall(self.pieces, text)
        known = self.known
        if len(known) >= MOST_KNOWN:
            known.clear()
        long = {}
        for word in set(words).difference(known):
            kept = known if len(word) <= LONGEST_KNOWN else long
            kept[word] = np.array(self.encode_piece(word.encode()), "<u4").tobytes()
        return b"".join([known[w] if w in known else long[w] for w in words] if long else map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for; they may part a character."""
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def token_ids(spark: SparkSession, encoder: BytePairEncoder, text: str = "text") -> Column:
    """Column expression: a text's token ids as little-endian unsigned 32-bit numbers; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.encode(t.decode()) for part in portions(texts) for t in part], pa.binary())

    return encoded(F.col(text))


def text_bytes(spark: SparkSession, encoder: BytePairEncoder, ids: str = "ids") -> Column:
    """Column expression: the UTF-8 text that a column of :func:`token_ids` stands for."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([shared.value.decode(i.as_py() or b"") for i in column], pa.binary())

    return decoded(F.col(ids))


def encoded_and_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    One row per row of ``documents``; a null text counts as empty. The digests are
    of the ids as little-endian unsigned 32-bit numbers and of the decoded bytes.
    """
    encoder = BytePairEncoder(read_ranks())
    documents = read_table(spark, root, "documents").select("doc_id", token_ids(spark, encoder).alias("ids"))
    return documents.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                            F.sha2(text_bytes(spark, encoder), 256).alias("decoded_sha256"))

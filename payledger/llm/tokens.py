"""Token ids of whole texts, each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from payledger.llm.batches import portions

END_ID = 2
#: Distinct words kept at a time; all are encoded again after that.
MOST_WORDS = 500_000
#: Text split into words at a time.
STEP_BYTES = 1 << 20


def tokenizer_file(path: str | None = None) -> str:
    """A tokenizer's definition, read on the driver so that workers need no file of their own."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


#: A word of Latin letters with ASCII symbols after it; the tokenizer always parts the two. An apostrophe may bind to letters.
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Ids of a text as little-endian unsigned 32-bit bytes.

    For byte-level tokenizers that lower case, drop white space and never join
    what it separates: the ids of a text are the ids of its words in a row.
    Words of Latin letters go straight to the tokenizer's model, all others
    through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = str.maketrans({c: spell.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text, each with the end id after it."""
        # Lower case in ASCII makes fewer distinct words. The tokenizer's special tokens keep their case.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        self.known = self.known if len(self.known) < MOST_WORDS else {}
        known = self.known
        for words in split:
            for word in set(words).difference(known):
                known[word] = self.encode_word(word.decode())
        end = np.array([END_ID], "<u4").tobytes()
        return [b"".join(map(known.__getitem__, words)) + end for words in split]

    def encode_word(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word.lower())
        if not plain:
            return pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        letters, symbols = plain.groups()
        spelled = letters if letters.isascii() else letters.translate(self.spelling)
        ids = pack_ids([t.id for t in self.model.tokenize(spelled)])
        return ids + self.encode_symbols(symbols) if symbols else ids

    def encode_symbols(self, symbols: str) -> bytes:
        """Ids of the symbols after a word, kept as those of a word of its own."""
        key = symbols.encode()
        if key not in self.known:
            self.known[key] = pack_ids([t.id for t in self.model.tokenize(symbols)])
        return self.known[key]


@lru_cache(maxsize=1)
def lasting_encoder(definition: str) -> WordEncoder:
    """An encoder that a Python worker keeps for its next tasks, with the words it knows."""
    return WordEncoder(definition)


def encoded_documents(batches: Iterator[pa.RecordBatch], encoder: WordEncoder) -> Iterator[tuple[list, list[bytes]]]:
    """Document ids and token ids of batches with the columns ``doc_id`` and ``text``, a bounded part at a time."""
    for batch in batches:
        ids, at = batch.column("doc_id").to_pylist(), 0
        for part in portions(batch.column("text"), STEP_BYTES):
            yield ids[at:at + len(part)], encoder.encode(part)
            at += len(part)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)

"""Encode texts with a byte-level BPE tokenizer, reusing the ids of passages that documents share.

A rolling hash over the last bytes cuts texts into chunks.  It depends on
content only, so documents that share a passage share its chunks, wherever
the passage stands and whatever surrounds it.  Each Python worker encodes a
chunk once and remembers its ids.

A chunk's first and last word may belong to longer ones that the cut went
through.  The text around a join is therefore encoded again, from the last
white space before it to the first one after it, over as many chunks as that
takes: such a tokenizer never joins a word to white space that follows it, so
there the ids agree exactly with those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.llm.arrow import text_pieces, with_columns
from flowlane.llm.tokens import MARKS, default_tokenizer
from flowlane.sources.tables import read_table

#: A chunk ends where this many low bits of the hash are zero: every 256 bytes on average.
CHUNK_BITS = 8
#: Bytes of text that the hash sees.
HASH_BYTES = 32
#: Bytes hashed, and ids decoded, at once.
BLOCK_BYTES = 1 << 20
BLOCK_IDS = 1 << 16
#: Bytes of chunks, and words with their white space, that a Python worker remembers; a full memory starts afresh.
REMEMBERED_BYTES = 32 << 20
REMEMBERED_WORDS = 400_000

_BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
#: White space that a cut between words must not follow; a superset of what tokenizers take for it.
_SPACES = re.compile("[\\s᠎​﻿] ")


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a UTF-8 text, its own end included; no character is cut."""
    found = []
    for start in range(0, len(data), BLOCK_BYTES):
        low = max(start - HASH_BYTES + 1, 0)
        block = data[low: start + BLOCK_BYTES]
        h = _BYTE_VALUES[block]
        for step in (1, 2, 4, 8, 16):  # after each step, h covers twice as many bytes
            h[step:] += h[:-step] * np.uint32(pow(0x9E3779B1, step, 1 << 32))
        ends = np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + low + 1
        found.append(ends[(ends > start) & (ends >= HASH_BYTES) & (ends < len(data))])
    ends = np.concatenate([*found, [len(data)]]).astype(np.int64)
    return ends[(ends == len(data)) | (data[np.minimum(ends, len(data) - 1)] & 0xC0 != 0x80)]


def _byte_letters() -> dict[str, int]:
    """Letters by which byte-level tokenizers write bytes: printable Latin-1 as it is, all others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Encodes and decodes texts exactly as the tokenizer of a file does, without special tokens around them."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or spec["model"]["type"] != "BPE":
            raise ValueError(f"{path} is no byte-level BPE tokenizer")
        added = spec["added_tokens"]
        #: Whether ids of words can be joined: nothing but white space decides where words begin.
        self.joins_words = (
            not spec["normalizer"] and split.get("use_regex", True) and not split["add_prefix_space"] and not spec["model"].get("dropout")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added))
        letters = _byte_letters()
        self.letters = {b: c for c, b in letters.items()}
        self.space = self.letters[0x20]
        pieces = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items() if all(c in letters for c in token)}
        pieces |= {t["id"]: t["content"].encode() for t in added}
        size = max(pieces) + 1
        self.lengths = np.array([len(pieces.get(i, b"")) for i in range(size)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(size)), np.uint8)
        self.line_end = self._whole("\n")
        self._marks = lru_cache(10_000)(self._whole)
        self.words: dict[str, bytes] = {}
        self.chunks: dict[bytes, tuple[str, bytes | None, str]] = {}
        self.remembered = 0

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _known(self, word: str) -> bytes:
        if word not in self.words:
            self.words[word] = self._word(word)
        return self.words[word]

    def _word(self, word: str) -> bytes:
        """Ids of a word with the space before it.

        The model alone encodes Latin letters.  Marks after them, and single
        line ends between such words, stand alone.
        """
        lines = word.split("\n")
        if not all(line.removeprefix(" ").rstrip(MARKS).isalpha() for line in lines) or max(word) > "ɏ":
            return self._whole(word)
        if len(lines) > 1:
            return self.line_end.join(map(self._known, lines))
        letters = word.rstrip(MARKS)
        if letters != word:
            return self._known(letters) + self._marks(word[len(letters):])
        spelled = word.replace(" ", self.space) if word.isascii() else "".join([self.letters[b] for b in word.encode()])
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _text(self, text: str) -> bytes:
        """Ids of a text of any length, by its words with the space before them."""
        if not text:
            return b""
        if "  " in text or "\n " in text or _SPACES.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        parts = [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]
        try:
            return b"".join(map(self.words.__getitem__, parts))
        except KeyError:
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
            for word in set(parts).difference(self.words):
                self.words[word] = self._word(word)
            return b"".join(map(self.words.__getitem__, parts))

    def _chunk(self, chunk: bytes) -> tuple[str, bytes | None, str]:
        """(text before the first safe place, ids up to the last one, text after it); no ids where no place is safe.

        A safe place is a space after a character that is none.
        """
        found = self.chunks.get(chunk)
        if found is None:
            text = chunk.decode()
            start, end = text.find(" ", 1), text.rfind(" ")
            while start > 0 and _SPACES.match(text, start - 1):
                start = text.find(" ", start + 1)
            while end > start and _SPACES.match(text, end - 1):
                end = text.rfind(" ", 0, end)
            found = (text[:start], self._text(text[start:end]), text[end:]) if start > 0 else (text, None, "")
            self.remembered += 5 * len(chunk) + 300
            if self.remembered > REMEMBERED_BYTES:
                self.chunks.clear()
                self.remembered = 0
            self.chunks[chunk] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text, as little-endian unsigned 32-bit integers."""
        if not self.joins_words:
            return self._whole(text.decode())
        if not text:
            return b""
        out, open_text, start = [], [], 0
        for end in chunk_ends(np.frombuffer(text, np.uint8)).tolist():
            before, ids, after = self._chunk(text[start:end])
            open_text.append(before)
            if ids is not None:
                out += [self._text("".join(open_text)), ids]
                open_text = [after]
            start = end
        return b"".join([*out, self._text("".join(open_text))])

    def decode(self, ids: bytes) -> str:
        """Text of ids; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(ids, "<u4")
        parts = []
        for first in range(0, len(ids), BLOCK_IDS):
            some = ids[first: first + BLOCK_IDS]
            lengths = self.lengths[some]
            at = np.repeat(self.starts[some] - (np.cumsum(lengths) - lengths), lengths)
            parts.append(self.bytes[at + np.arange(len(at))].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


_TOKENIZERS: dict[str, ByteTokenizer] = {}


def byte_tokenizer(path: str) -> ByteTokenizer:
    """This Python worker's tokenizer of a file; what it remembers lives as long as the worker."""
    if path not in _TOKENIZERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _TOKENIZERS[path] = ByteTokenizer(path)
    return _TOKENIZERS[path]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with token_ids: the ids of each whole text, as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  A column named token_ids is replaced.
    """
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        encode = byte_tokenizer(tokenizer).encode
        ids = [encode(t.as_buffer().to_pybytes()) for _, texts in text_pieces(batch[text]) for t in texts.cast(pa.large_binary())]
        return [pa.array(ids, pa.binary())]

    return with_columns(docs, "token_ids binary", run)


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with decoded: the text of each row's ids, special tokens included; null for null.

    A column named decoded is replaced.
    """
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        decode = byte_tokenizer(tokenizer).decode
        return [pa.array([None if x is None else decode(x) for x in batch[ids].to_pylist()], pa.string())]

    return with_columns(docs, "decoded string", run)


def round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and give the checksums of both."""
    path = default_tokenizer("byte_bpe_50k.json")
    ids = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return decode_ids(ids.drop("text"), path).select(
        "doc_id", F.octet_length("token_ids").cast("bigint").__truediv__(4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Tokenize whole texts with a tokenizer file, remembering words already seen.

A tokenizer that drops white space gives each space-separated chunk the same
ids wherever it stands, so a text's ids are the joined ids of its chunks.
Natural text repeats its words: looking them up is several times faster than
encoding every text afresh.  For a tokenizer that keeps white space, texts
are encoded whole; for one that does not split marks off words, chunks are.
"""

from __future__ import annotations

import os
from array import array

import numpy as np

#: Words and chunks remembered per Python worker (about 200 MB); a full memory starts afresh.
REMEMBERED_WORDS = 700_000
REMEMBERED_CHUNKS = 500_000

#: ASCII marks that end a word; apostrophes and ``<`` can begin longer tokens.
MARKS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """How the tokenizer's model spells each letter; KeyError for letters that depend on their neighbours."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        plain = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)
        if ord(letter) >= 0x300 or len(parts) != 1:
            raise KeyError(letter)
        self[letter] = parts[0][0]
        return parts[0][0]


class TextEncoder:
    """``encode(text)`` gives a text's ids, exactly as the tokenizer would."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.typecode = "H" if size <= 1 << 16 else "I"
        self.dtype = np.dtype(self.typecode)
        self.drops_spaces = not self._ids(" \n ") and self._ids("ab \ncd") == self._ids("ab") + self._ids("cd")
        self.letters = _Letters(self.tokenizer)
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.lowers = self._ids("The AbC") == self._ids("the abc")
        self.splits_marks = all(self._parts(f"ab{m}") == 2 for m in MARKS) and all(
            np.frombuffer(self._word(w), self.dtype).tolist() == self._ids(w) for w in ("a", "abc", "Words", "Zürich"))

    def _parts(self, text: str) -> int:
        """How many parts the tokenizer cuts a text into before its model sees them."""
        return len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text)) if self.tokenizer.pre_tokenizer else 1

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> bytes:
        """Ids of a run of letters, which is one pre-token: the model alone encodes it."""
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            try:
                letters = self.letters
                ids = [t.id for t in self.model.tokenize("".join([letters[c] for c in word]))]
            except KeyError:
                ids = self._ids(word)
            found = self.words[word] = array(self.typecode, ids).tobytes()
        return found

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk without white space; ASCII marks after letters are tokens of their own."""
        word = chunk.rstrip(MARKS)
        if not self.splits_marks or not word.isalpha():
            return array(self.typecode, self._ids(chunk)).tobytes()
        found = self._word(word.lower() if self.lowers and word.isascii() else word)
        if len(word) == len(chunk):
            return found
        marks = chunk[len(word):]
        if marks not in self.words:
            self.words[marks] = array(self.typecode, self._ids(marks)).tobytes()
        return found + self.words[marks]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text`` (none for null), of the smallest unsigned type that holds the vocabulary."""
        if not text:
            return np.empty(0, self.dtype)
        if not self.drops_spaces:
            return np.array(self._ids(text), self.dtype)
        parts = text.replace("\n", " ").split(" ")
        try:
            joined = b"".join(map(self.chunks.__getitem__, parts))
        except KeyError:
            if len(self.chunks) >= REMEMBERED_CHUNKS:
                self.chunks.clear()
            for p in set(parts).difference(self.chunks):
                self.chunks[p] = self._chunk(p)
            joined = b"".join(map(self.chunks.__getitem__, parts))
        return np.frombuffer(joined, self.dtype)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for a tokenizer file; its memory lives as long as the worker."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]

"""Words of many texts at once: boundaries and 64-bit hashes, computed in NumPy.

A word is a run of bytes outside a set of separators; A-Z count as a-z.
Hashes are equal for equal words and differ for others except with a chance
of about 2**-64 per pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on each other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Hashes of all words in order; text i has words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``width`` consecutive words and their bounds per text; a shorter text is one shingle."""
        n = self.counts()
        out = np.zeros(len(self.hashes), np.uint64)
        for k in range(min(width, len(out))):
            out[: len(out) - k] = mix(out[: len(out) - k] + self.hashes[k:])
        per_text = np.where(n == 0, 0, np.maximum(n - width + 1, 1))
        bounds = np.concatenate([[0], np.cumsum(per_text)])
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], per_text)
        found = out[at]
        for i in np.flatnonzero((n > 0) & (n < width)):
            h = np.zeros(1, np.uint64)
            for k in range(self.first[i], self.first[i + 1]):
                h = mix(h + self.hashes[k: k + 1])
            found[bounds[i]] = mix(h + np.uint64(n[i]))[0]
        return found, bounds


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Words of every text of an Arrow string array without nulls."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    if not len(offsets) or offsets[-1] == offsets[0]:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    b = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[b]
    edge = np.zeros(len(b) + 1, bool)  # a text's first byte begins a word even after another text's last
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    with np.errstate(over="ignore"):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[b] * _powers(_BASE, len(b)), dtype=np.uint64)])
        hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(b))[starts])
    return Words(hashes, np.searchsorted(starts, offsets))

"""Keep token counts right while texts are edited, without encoding them anew.

A document is held as short segments that begin at white space, with a tree of
sums over their lengths and token counts.  An edit finds the segments it
touches from the tree, re-encodes only those (their white-space bounds are
the context that token boundaries need), and updates the sums above them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowlane.llm.arrow import with_columns
from flowlane.llm.tokens import default_tokenizer, encoder
from flowlane.sources.tables import read_table

SEGMENT_CHARS = 256

PRIVATE_DATA = {
    "[EMAIL]": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "[ADDRESS]": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])",
    "[KEY]": r"\b(?:AKIA[0-9A-Z]{16}|[0-9a-f]{40})\b",
    "[NUMBER]": r"(?<![0-9])\+?[0-9](?:[ -]?[0-9]){8,18}(?![0-9])",
}
_PRIVATE = re.compile("|".join(f"({p})" for p in PRIVATE_DATA.values()))
#: Every match holds one of these.
_SIGN = re.compile(r"[0-9@]|AKIA|[a-f]{40}")


class CountedText:
    """A text under edits and its number of tokens.

    ``count`` gives a text's tokens and must not depend on what stands beyond
    the white space around it.
    """

    def __init__(self, text: str, count, segment_chars: int = SEGMENT_CHARS) -> None:
        self.count = count
        cuts = [m.start() for m in re.finditer(rf"(?s)(?<=.{{{segment_chars}}})[ \n]", text)] if len(text) > segment_chars else []
        bounds = [0]
        for cut in cuts:
            if cut - bounds[-1] >= segment_chars:
                bounds.append(cut)
        bounds.append(len(text))
        self.segments = [text[a:b] for a, b in zip(bounds, bounds[1:])]
        self.leaves = 1 << max(len(self.segments) - 1, 0).bit_length()
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i, segment in enumerate(self.segments):
            self.chars[self.leaves + i], self.tokens[self.leaves + i] = len(segment), count(segment)
        for node in range(self.leaves - 1, 0, -1):
            self._add_up(node)
        self.encoded_chars = 0

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, i: int, segment: str) -> None:
        self.segments[i] = segment
        node = self.leaves + i
        self.chars[node], self.tokens[node] = len(segment), self.count(segment) if segment else 0
        self.encoded_chars += len(segment)
        while node > 1:
            node >>= 1
            self._add_up(node)

    def _find(self, position: int) -> tuple[int, int]:
        """The segment that holds a character position, and the position of its first character."""
        node, before = 1, 0
        while node < self.leaves:
            node *= 2
            if position - before >= self.chars[node]:
                before += self.chars[node]
                node += 1
        return min(node - self.leaves, len(self.segments) - 1), before

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.segments)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of characters ``start:end``; positions beyond the text count as its end."""
        size = self.chars[1]
        start, end = min(max(start, 0), size), min(max(end, start, 0), size)
        first, before = self._find(min(start, max(size - 1, 0)))
        last, _ = self._find(min(max(end, start), max(size - 1, 0)))
        joined = "".join(self.segments[first: last + 1])
        joined = joined[: start - before] + new + joined[end - before:]
        while first and joined[:1] not in (" ", "\n"):  # it now continues the segment before
            first -= 1
            joined = self.segments[first] + joined
        for i in range(first + 1, last + 1):
            if self.segments[i]:
                self._set(i, "")
        self._set(first, joined)


def private_data_edits(text: str | None) -> list[tuple[int, int, str]]:
    """Edits that mask e-mail and network addresses, access keys and long numbers."""
    text, names, found, at = text or "", list(PRIVATE_DATA), [], 0
    while sign := _SIGN.search(text, at):  # what holds no sign need not be searched
        start = max(text.rfind(" ", at, sign.start()) + 1, text.rfind("\n", at, sign.start()) + 1, at)
        at = text.find("\n", sign.start()) + 1 or len(text)
        found += [(m.start(), m.end(), names[m.lastindex - 1]) for m in _PRIVATE.finditer(text, start, at)]
    return found


def count_after_edits(docs: DataFrame, tokenizer: str, edits=private_data_edits, text: str = "text") -> DataFrame:
    """Add tokens_before, n_edits, n_tokens (after the edits) and encoded_chars (encoded again for them).

    ``edits(text)`` lists (start, end, new text) by positions in the original
    text; they are applied from the last to the first, and one that overlaps an
    edit applied before it ends where that begins.  Null and empty texts have
    no tokens.  The tokenizer must drop white space.
    """

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        encode = encoder(tokenizer).encode
        if not encoder(tokenizer).drops_spaces:
            raise ValueError(f"{tokenizer} keeps white space, so parts of a text cannot be counted alone")
        out = []
        for value in batch[text]:
            value = value.as_py() or ""
            changes = sorted(edits(value), reverse=True)
            if not changes:
                n = len(encode(value))
                out.append((n, 0, n, 0))
                continue
            counted = CountedText(value, lambda part: len(encode(part)))
            before, limit = counted.n_tokens, len(value)
            for start, end, new in changes:
                counted.replace(start, min(end, limit), new)
                limit = start
            out.append((before, len(changes), counted.n_tokens, counted.encoded_chars))
        return [pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 4)]

    return with_columns(docs, "tokens_before bigint, n_edits bigint, n_tokens bigint, encoded_chars bigint", run)


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after private data is masked."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_after_edits(docs, default_tokenizer("word_bpe_49k.json")).drop("text")

"""Find benchmark passages inside training documents.

Each batch of documents is indexed (:mod:`flowlane.llm.fm_index`) and every
phrase of the benchmark is looked up in it: backward search finds the
occurrences, sampled suffix positions locate them, and overlapping ones merge
into the spans to remove.  Words that no benchmark item uses cannot be part
of an occurrence, so only runs of benchmark words enter the index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.llm.arrow import text_pieces, with_columns
from flowlane.llm.fm_index import FMIndex
from flowlane.llm.words import NOT_ALPHANUMERIC, split_words
from flowlane.sources.tables import read_table

PHRASE_WORDS = 13
#: Benchmark text sent to the executors at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 16 << 20


class Phrases:
    """All windows of ``width`` words of some benchmark items; a shorter item is one window."""

    def __init__(self, ids: list[str], texts: list[str | None], width: int) -> None:
        words = split_words(pa.array([t or "" for t in texts], pa.string()), NOT_ALPHANUMERIC)
        self.vocabulary = np.unique(words.hashes)
        symbols = np.searchsorted(self.vocabulary, words.hashes) + 1
        rows, owners = [], []
        for item, (a, b) in enumerate(zip(words.first, words.first[1:])):
            for start in range(a, max(b - width, a) + 1 if b > a else a):
                row = np.zeros(width, np.int64)
                window = symbols[start: min(start + width, b)]
                row[width - len(window):] = window
                rows.append(row)
                owners.append(item)
        self.ids = ids
        self.windows, which = np.unique(np.array(rows or np.empty((0, width)), np.int64), axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(1)
        order = np.argsort(which, kind="stable")
        self.owners = np.array(owners, np.int64)[order]
        self.first_owner = np.searchsorted(np.ravel(which)[order], np.arange(len(self.windows) + 1))


def _benchmark_words(texts: pa.Array, phrases: Phrases):
    """Per text its word count; the text to index, with the row and word number behind each symbol."""
    counts, symbols, rows, places = np.zeros(len(texts), np.int64), [], [], []
    shortest = int(phrases.lengths.min()) if len(phrases.lengths) else 1
    for first, piece in text_pieces(texts):
        words = split_words(piece, NOT_ALPHANUMERIC)
        counts[first: first + len(piece)] = words.counts()
        at = np.searchsorted(phrases.vocabulary, words.hashes)
        at[at == len(phrases.vocabulary)] = 0
        known = phrases.vocabulary[at] == words.hashes if len(phrases.vocabulary) else np.zeros(len(at), bool)
        row = np.repeat(np.arange(len(piece)), words.counts())
        place = np.arange(len(at)) - np.repeat(words.first[:-1], words.counts())
        begins = known & ~(np.concatenate([[False], known[:-1]]) & (place > 0))
        run = np.cumsum(begins) - 1
        long_runs = np.bincount(run[known], minlength=1) >= shortest
        keep = np.flatnonzero(known & long_runs[run] if known.any() else known)
        if len(keep):
            gaps = np.flatnonzero(begins[keep])[1:]
            symbols.append(np.append(np.insert(at[keep] + 1, gaps, 0), 0))
            rows.append(np.append(np.insert(row[keep] + first, gaps, -1), -1))
            places.append(np.append(np.insert(place[keep], gaps, -1), -1))
    joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (symbols, rows, places)]
    return counts, *joined


def _find(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, list, list]:
    """Word count, merged spans and ids of the items found, for each text."""
    counts, symbols, rows, places = _benchmark_words(texts, phrases)
    spans: list[list] = [[] for _ in counts]
    items: list[set] = [set() for _ in counts]
    if len(symbols):
        index = FMIndex(symbols)
        low, high = index.search(phrases.windows, phrases.lengths)
        n = high - low
        window = np.repeat(np.arange(len(n)), n)
        starts = index.locate(np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n))
        for w, row in set(zip(window.tolist(), rows[starts].tolist())):
            owners = phrases.owners[phrases.first_owner[w]: phrases.first_owner[w + 1]]
            items[row].update(phrases.ids[i] for i in owners.tolist())
        cover = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + phrases.lengths[window], -1)
        covered = np.concatenate([[False], np.cumsum(cover) > 0])
        edges = np.flatnonzero(covered[1:] != covered[:-1])
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            spans[rows[a]].append({"start": int(places[a]), "end": int(places[a]) + b - a})
    return counts, spans, [sorted(x) for x in items]


def _merged(spans: Column) -> Column:
    """Join spans that overlap or touch."""
    last = lambda done: F.element_at(done, -1)
    joins = lambda done, s: (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"])
    grown = lambda done, s: F.concat(
        F.slice(done, 1, F.size(done) - 1),
        F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end"))),
    )
    return F.aggregate(
        F.array_sort(spans), F.expr("CAST(array() AS array<struct<start:bigint,end:bigint>>)"),
        lambda done, s: F.when(joins(done, s), grown(done, s)).otherwise(F.concat(done, F.array(s))),
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    width: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add n_words, spans (start and end word, merged) and items (ids found, as text) to every document.

    Any ``width`` consecutive words of an item count as a passage, and so does
    a whole shorter item.  Null and empty texts have no words; items without
    words are never found.  Columns of these names are replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-int(size) // block_bytes) or 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([r.id for r in rows], [r.text for r in rows], width))

        def run(batch: pa.RecordBatch, phrases=phrases) -> list[pa.Array]:
            counts, spans, found = _find(batch[text], phrases.value)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array(counts, pa.int64()), pa.array(spans, span), pa.array(found, pa.list_(pa.string()))]

        docs = with_columns(
            docs, f"n_words bigint, _spans{k} array<struct<start:bigint,end:bigint>>, _items{k} array<string>", run)
    parts = lambda name: F.flatten(F.array(*[F.col(f"_{name}{k}") for k in range(blocks)]))
    return docs.withColumns({
        "spans": _merged(parts("spans")), "items": F.array_sort(F.array_distinct(parts("items"))),
    }).drop(*[f"_{name}{k}" for name in ("spans", "items") for k in range(blocks)])


def words_hit() -> Column:
    """Words of a document inside benchmark passages."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated() -> Column:
    """At least a twentieth of the words stand in benchmark passages."""
    return (words_hit() > 0) & (20 * words_hit() >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words in benchmark passages, items found and whether it counts as contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "spans",
    )

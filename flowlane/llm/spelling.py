"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

Every prefix of a word is a node of a trie, and every suffix is a node of the
trie of reversed words.  A node's number follows from its parent's number and
its letter, so all tasks number a node alike without exchanging anything.
A word that leaves out its letter at some position is then a pair of integers
(prefix node, suffix node), and so is a word cut between two letters:

* words that share a pair with a letter left out differ by a replaced letter;
* a word left out of a letter meets the shorter word, cut at the same place.

A pair never holds more words than there are letters, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlane.llm.arrow import map_batches
from flowlane.llm.components import follow
from flowlane.llm.words import mix
from flowlane.session import stored

#: Letters of a word: ASCII and Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A variant's form occurs at least this many times as often.
FORM_RATIO = 2
#: Letters whose pairs are computed at once in a task.
PIECE_LETTERS = 1 << 18

CUT, LEFT_OUT, LEFT_OUT_AGAIN = 0, 1, 2


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def words_of(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc, word) per run of letters of every text, with A-Z in lower case; null texts have none."""
    runs = docs.select(F.col(doc_id).alias("doc"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.select("doc", lower_ascii(F.col("run")).alias("word"))


def _node_numbers(letters: np.ndarray, first: np.ndarray, lengths: np.ndarray, step: int) -> np.ndarray:
    """Numbers of the nodes that each word passes, one more than it has letters, walking by ``step`` from ``first``."""
    at = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    numbers = np.zeros(int((lengths + 1).sum()), np.uint64)
    active = np.arange(len(lengths))
    node = np.zeros(len(lengths), np.uint64)
    for depth in range(int(lengths.max(initial=0))):
        longer = lengths[active] > depth
        active, node = active[longer], node[longer]
        node = mix(node + letters[first[active] + step * depth])
        numbers[at[active] + depth + 1] = node
    return numbers


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of every word: (index of the word, prefix node, suffix node, kind).

    Kinds: ``CUT`` between letters; ``LEFT_OUT`` for a letter that differs from
    the one before it; ``LEFT_OUT_AGAIN`` for one that repeats it, as leaving
    out either letter of a double one gives the same word.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    letters = codes.astype(np.uint64) + np.uint64(1)
    lengths = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(lengths) - lengths
    ahead = _node_numbers(letters, first, lengths, 1)
    back = _node_numbers(letters, first + lengths - 1, lengths, -1)

    word = np.repeat(np.arange(len(words)), lengths + 1)
    at = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    place = np.arange(len(word)) - at[word]
    suffix = at[word] + lengths[word] - place  # node of all letters from ``place`` on
    inner = np.flatnonzero(place < lengths[word])
    letter = (first[word] + place)[inner]
    again = (place[inner] > 0) & (codes[letter] == codes[letter - 1])
    kinds = np.where(again, LEFT_OUT_AGAIN, LEFT_OUT)
    return (
        np.concatenate([word, word[inner]]),
        np.concatenate([ahead, ahead[inner]]),
        np.concatenate([back[suffix], back[suffix[inner] - 1]]),
        np.concatenate([np.full(len(word), CUT), kinds]).astype(np.int8),
    )


def _pairs(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks, texts = batch["rank"].to_numpy(), batch["word"].to_pylist()
            sizes = np.cumsum([len(t) for t in texts])
            cuts = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, PIECE_LETTERS), "right"))
            for start, end in zip(cuts, [*cuts[1:], len(texts)]):
                word, prefix, suffix, kind = node_pairs(texts[start:end])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix.view(np.int64)), pa.array(suffix.view(np.int64)), pa.array(ranks[start:end][word]), pa.array(kind)],
                    ["prefix", "suffix", "rank", "kind"])

    return map_batches(words.select("rank", "word"), run, "prefix bigint, suffix bigint, rank bigint, kind tinyint")


def near_words(words: DataFrame) -> DataFrame:
    """For ``words`` (rank, word) with near ones: rank, n_near and best, the smallest rank of a near word."""
    pairs = _pairs(words)
    groups = pairs.groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list(F.struct("rank", "kind"))).alias("all")).where(
        F.size("all") > 1)
    left_out = F.size(F.filter("all", lambda m: m["kind"] != CUT))
    fresh = F.size(F.filter("all", lambda m: m["kind"] == LEFT_OUT))
    members = groups.select("all", left_out.alias("left_out"), fresh.alias("fresh"), F.posexplode("all").alias("at", "me"))
    shorter = F.when(F.col("me.kind") == LEFT_OUT, F.size("all") - F.col("left_out")).otherwise(0)
    found = F.when(F.col("me.kind") == CUT, F.col("fresh")).otherwise(F.col("left_out") - 1 + shorter)
    best = F.get("all", F.when(F.col("at") == 0, 1).otherwise(0))["rank"]
    return members.select(F.col("me.rank").alias("rank"), found.alias("n"), best.alias("best")).groupBy("rank").agg(
        F.sum("n").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words of ``words`` (word) with the usual form of each.

    Only words of at least ``min_letters`` letters and ``min_count`` occurrences
    count.  Columns: word; n, its occurrences; n_near, how many words one edit
    turns it into; form, the most frequent of these (ties: the first in
    code-point order) if it occurs at least twice as often, and form_n; root,
    where following forms ends (the word itself if it has none).  Null words
    are ignored; an empty table gives an empty result.
    """
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where(
        (F.length("word") >= min_letters) & (F.col("n") >= min_count))
    # Sorted partitions are numbered in order: the smaller of two ranks is the more frequent word.
    ranked = stored(counts.orderBy(F.desc("n"), "word").withColumn("rank", F.monotonically_increasing_id()), "spelling-words")
    near = stored(ranked.join(near_words(ranked), "rank", "left"), "near-words")
    best = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = stored(near.join(best, "best").where(F.col("form_n") >= FORM_RATIO * F.col("n")).select("rank", "best", "form", "form_n"), "spelling-forms")
    # A form occurs at least twice as often as its variant, so chains of forms are short and never close.
    ends = follow(forms.select(F.col("rank").alias("id"), F.col("best").alias("to")))
    roots = ends.join(ranked.select(F.col("rank").alias("to"), F.col("word").alias("root")), "to").select(F.col("id").alias("rank"), "root")
    return near.drop("best").join(forms.drop("best"), "rank", "left").join(roots, "rank", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")

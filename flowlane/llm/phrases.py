"""Mine collocations: phrases whose words occur together far more often than apart.

Phrases are counted by sampling and checking.  A sample of the documents
proposes words and word pairs that are likely to be frequent.  One pass over
all documents then counts exactly the proposed phrases and their border: the
phrases that were not proposed although all their parts were, and all words.
Where a phrase of the border turns out to be frequent, longer ones that hold
it may be missing; a further pass counts just these, until no border phrase
fails.  All other phrases have an infrequent part and cannot be frequent.

Proposals are held in a bitmap of bounded size.  On a very large corpus it
takes some unlikely phrases for proposed ones; they are counted in vain, but
no frequent phrase is missed and no count changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlane.llm.arrow import map_batches, text_pieces
from flowlane.llm.words import mix, split_words
from flowlane.session import stored
from flowlane.sources.tables import read_table

MIN_COUNT = 10
#: A phrase is dropped if a longer one that holds it occurs at least this often, in percent of its own count.
ABSORBED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
#: Share of the documents that proposes phrases, and how often one must occur there: less than a frequent one would.
SAMPLE = 0.25
SAMPLE_COUNT = 2
#: Bits of the bitmap for each proposed phrase, and in all (64 MB).
BITS_EACH = 16
MAX_BITS = 29

PIECE_ENDS = "[.,;:!?\n-\r]"
#: Bytes of text split into words at once in a task.
PIECE_BYTES = 1 << 19
#: Words whose phrases are handled at once in a task.
BLOCK_WORDS = 1 << 20

COUNTS = "lang string, word string, w1 bigint, w2 bigint, w3 bigint, n bigint"


class Proposals:
    """A set of words and word pairs, by number; it may hold a few others too."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits
        self.shift = np.uint64(64 - (len(bits) * 8).bit_length() + 1)

    def holds(self, first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
        key = first if second is None else first ^ (second << np.uint64(1) | second >> np.uint64(63))
        at = key >> self.shift
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    @classmethod
    def of(cls, phrases: DataFrame, size: int) -> Proposals:
        """Words and pairs of ``phrases`` (w1, w2; 0 for none) in 2**size bits; only these bits reach the driver."""
        w2 = F.col("w2")
        key = F.col("w1").bitwiseXOR(F.shiftleft(w2, 1).bitwiseOR(F.shiftrightunsigned(w2, 63)))
        at = F.shiftrightunsigned(key, 64 - size) + 1  # these functions count from 1
        parts = phrases.select(F.bitmap_bucket_number(at).alias("part"), F.bitmap_bit_position(at).alias("bit"))
        bits = np.zeros(1 << size - 3, np.uint8)
        for part, held in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
            bits[(part - 1) * len(held): part * len(held)] = np.frombuffer(held, np.uint8)
        return cls(bits)


def _phrase_rows(texts: pa.Array, langs: pa.Array, before: Proposals | None, now: Proposals | None, words: bool, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of a few texts' words, and one row for each phrase that ``now`` makes countable and ``before`` did not."""
    names = [f.split()[0] for f in COUNTS.split(", ")]
    pieces = pc.split_pattern_regex(pc.replace_substring(pc.ascii_lower(texts), "\t", " "), PIECE_ENDS)
    parts = pc.split_pattern(pieces.flatten(), " ")
    found, piece = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    real = pc.greater(pc.binary_length(found), 0)
    found, piece = found.filter(real).dictionary_encode(), piece[real.to_numpy(zero_copy_only=False)]
    if not len(found):
        return
    lang = langs.dictionary_encode()
    of_lang = lang.indices.to_numpy()[pc.list_parent_indices(pieces).to_numpy()[piece]]
    hashes, lang_hashes = split_words(found.dictionary, b"").hashes, _hashes_of_any(lang.dictionary)
    w = mix(hashes[found.indices.to_numpy()] + lang_hashes[of_lang])  # a word of another language is another word
    if words:
        ids, at, n = np.unique(w, return_index=True, return_counts=True)
        none = pa.array(np.zeros(len(ids), np.int64))
        yield pa.RecordBatch.from_arrays([
            lang.dictionary.take(pa.array(of_lang[at])), found.take(pa.array(at)).dictionary_decode(), pa.array(ids.view(np.int64)), none, none,
            pa.array(n)], names)
    for start in range(0, len(w), BLOCK_WORDS):
        a = w[start: start + BLOCK_WORDS + 2]
        together = np.diff(piece[start: start + BLOCK_WORDS + 2]) == 0
        known = now.holds(a) if now else np.ones(len(a), bool)
        known_before = before.holds(a) if before else np.zeros(len(a), bool)
        for length in range(2, longest + 1):
            if length == 3:
                pair = a[:-1], a[1:]
                known = now.holds(*pair) if now else np.ones(len(together), bool)
                known_before = before.holds(*pair) if before else np.zeros(len(together), bool)
                together = together[:-1] & together[1:]
            new = together & known[:-1] & known[1:] & ~(known_before[:-1] & known_before[1:])
            at = np.flatnonzero(new[:BLOCK_WORDS])
            ids = [pa.array(a[at + k].view(np.int64)) for k in range(length)] + [pa.array(np.zeros(len(at), np.int64))] * (3 - length)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(at), pa.string()), pa.nulls(len(at), pa.string()), *ids, pa.array(np.ones(len(at), np.int64))], names)


def _hashes_of_any(names: pa.Array) -> np.ndarray:
    """Hashes of distinct names, which may be empty."""
    return split_words(pc.binary_join_element_wise("=", names, ""), b"").hashes


def _count(docs: DataFrame, before: Proposals | None, now: Proposals | None, words: bool, longest: int) -> DataFrame:
    """Number of occurrences of words, and of phrases that ``now`` makes countable and ``before`` did not."""
    held = docs.sparkSession.sparkContext.broadcast((before, now))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_pieces(batch["text"], PIECE_BYTES):
                yield from _phrase_rows(texts, batch["lang"].slice(first, len(texts)), *held.value, words, longest)

    return map_batches(docs, run, COUNTS).groupBy("lang", "word", "w1", "w2", "w3").agg(F.sum("n").alias("n"))


def frequent_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, sample: float = SAMPLE, sample_count: int = SAMPLE_COUNT
) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all words and phrases of two or three words that occur ``min_count`` times or more in a language.

    ``docs`` has columns lang and text, without nulls in lang.  Words are
    numbered per language (w1, w2, w3; 0 for none); lang and word are given
    for single words.  The second table counts all words of each language (lang, n).
    """
    likely = stored(_count(docs.sample(sample, seed=5), None, None, True, 2).where(F.col("n") >= sample_count), "sampled-phrases")
    size = min(max((BITS_EACH * likely.count()).bit_length(), 20), MAX_BITS)
    before, now, counted = None, Proposals.of(likely, size), None
    while True:
        found = _count(docs, before, now, before is None, 3)
        if counted is None:
            found = stored(found.where((F.col("n") >= min_count) | (F.col("w2") == 0)), "phrases")
            totals = found.where("w2 = 0").groupBy("lang").agg(F.sum("n").alias("n"))
            found = counted = found.where(F.col("n") >= min_count)
        else:
            found = stored(found.where(F.col("n") >= min_count), "phrases")
            counted = counted.unionByName(found)
        closed = Proposals(now.bits | Proposals.of(found.where("w3 = 0"), size).bits)
        if (closed.bits == now.bits).all():
            return counted, totals
        before, now = now, closed


def _score(together: Column, first: Column, rest: Column) -> Column:
    """Millionths of together² / (first * rest), rounded down, in exact arithmetic."""
    a, b, c = (x.cast("decimal(15,0)") for x in (together, first, rest))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), b * c)


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT, top: int = PHRASES_PER_LANGUAGE,
    lang: str = "lang", text: str = "text", **sampling: float,
) -> DataFrame:
    """The best phrases of two or three words of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and split at punctuation and line ends; no
    phrase crosses these.  ``a`` counts the phrase, ``l`` and ``r`` its two
    parts at the cut where a² / (l * r) is smallest (ties: the first cut); the
    score is that ratio in millionths.  ``n`` counts all words of the language.
    Phrases that mostly occur inside one longer frequent phrase are left out.
    Equal scores rank by ``a``, then by phrase.  A null language counts as
    "und"; null and empty texts hold no words; other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts, totals = frequent_phrases(docs, min_count, **sampling)
    words = counts.where("w2 = 0").select("lang", "word", "w1", "n")
    first, second = (words.select(F.col("w1").alias(w), F.col("word").alias(f"word_{w}"), F.col("n").alias(f"n_{w}")) for w in ("w1", "w2"))
    triples = counts.where("w3 <> 0").select("w1", "w2", "w3", F.col("n").alias("a"))
    longer = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("part"), "a")
    longer = longer.groupBy("part.w1", "part.w2").agg(F.max("a").alias("longest"))
    pairs = counts.where("w2 <> 0 AND w3 = 0").select("w1", "w2", F.col("n").alias("a")).join(
        first.join(words.select("w1", "lang"), "w1"), "w1").join(second, "w2").join(longer, ["w1", "w2"], "left")
    pairs = stored(pairs, "word-pairs")

    ahead = pairs.select("lang", "w1", "w2", "word_w1", "word_w2", "n_w1", F.col("a").alias("n_start"))
    behind = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word_w2").alias("word_w3"), F.col("n_w2").alias("n_w3"), F.col("a").alias("n_end"))
    triples = triples.join(ahead, ["w1", "w2"]).join(behind, ["w2", "w3"])
    cut_1, cut_2 = _score(F.col("a"), F.col("n_w1"), F.col("n_end")), _score(F.col("a"), F.col("n_start"), F.col("n_w3"))
    early = cut_1 <= cut_2
    found = triples.select(
        "lang", F.concat_ws(" ", "word_w1", "word_w2", "word_w3").alias("phrase"), "a",
        F.when(early, F.col("n_w1")).otherwise(F.col("n_start")).alias("l"), F.when(early, F.col("n_end")).otherwise(F.col("n_w3")).alias("r"),
        F.least(cut_1, cut_2).alias("score"))
    kept = pairs.where(F.col("longest").isNull() | (100 * F.col("longest") < absorbed_percent * F.col("a")))
    found = found.unionByName(kept.select(
        "lang", F.concat_ws(" ", "word_w1", "word_w2").alias("phrase"), "a", F.col("n_w1").alias("l"), F.col("n_w2").alias("r"),
        _score(F.col("a"), F.col("n_w1"), F.col("n_w2")).alias("score")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language among all documents."""
    return collocations(read_table(spark, data_dir, "documents"))

"""Name the language of texts with character language models.

Each language has an interpolated Kneser-Ney model over character n-grams,
fitted on a bounded sample of its labelled texts and kept as sorted arrays of
n-gram hashes.  A text gets the language whose model gives it the lowest
cross-entropy per character.  It is rejected when even that model finds it
closer to shuffled letters than to real text.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlane.llm.arrow import text_pieces, with_columns
from flowlane.session import ship_package
from flowlane.sources.tables import read_table

ORDER = 4
#: Labelled texts per language that a model learns from, and the longest text taken whole (characters).
SAMPLE_TEXTS = 400
SAMPLE_TEXT_CHARS = 50_000
#: Characters taken of a longer text; few, as all texts of a language may be long and are held in memory together.
LONG_TEXT_CHARS = 5_000
UNKNOWN = "und"
#: Text scored at once; each byte takes about 80 bytes of temporary arrays.
SCORED_BYTES = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTERS: list[np.ndarray] = []


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with single spaces between words, and the text of each; zeros pad the start of a text."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    pad = "\0" * (ORDER - 1)
    codes = np.frombuffer("".join(pad + t.replace("\0", " ").lower() for t in texts).encode("utf-32-le", "replace"), np.uint32)
    begins = codes == 0
    text = (np.cumsum(begins) - 1) // (ORDER - 1)
    codes = np.where(_LETTERS[0][codes] | begins, codes, np.uint32(32))
    space = codes == 32
    keep = ~(space & np.concatenate([[False], space[:-1] | begins[:-1]]))
    return codes[keep].astype(np.uint64), text[keep]


def _grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` symbols that end at each position."""
    out = np.zeros(len(symbols), np.uint64)
    for k in reversed(range(order)):
        out[k:] = (out[k:] + symbols[: len(symbols) - k] + np.uint64(1)) * _STEP
        out ^= out >> np.uint64(29)
    return out


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return at, table[at] == keys


@dataclass
class KneserNey:
    """Per order, sorted n-gram hashes with their probability, and context hashes with their back-off weight."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    limit: float = np.inf

    @classmethod
    def fit(cls, texts: list[str]) -> KneserNey:
        symbols, _ = _symbols(texts)
        real = symbols > 0
        hashes = [_grams(symbols, k)[real] for k in range(ORDER + 1)]
        before = [np.zeros(real.sum(), np.uint64)] + [_grams(np.concatenate([[np.uint64(0)], symbols[:-1]]), k)[real] for k in range(1, ORDER)]
        floor = 1.0 / (len(np.unique(symbols[real])) + 1000)
        model = cls([], [], floor)
        for k in range(1, ORDER + 1):
            if k == ORDER:
                first, counts = np.unique(hashes[k], return_index=True, return_counts=True)[1:]
            else:  # how many different symbols an n-gram follows
                wider = np.unique(hashes[k + 1], return_index=True)[1]
                _, first, counts = np.unique(hashes[k][wider], return_index=True, return_counts=True)
                first = wider[first]
            gram, context = hashes[k][first], before[k - 1][first]
            names, which = np.unique(context, return_inverse=True)
            total = np.bincount(which, counts)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            weight = discount * np.bincount(which) / total
            lower = model.probability([h[first] for h in hashes], [h[first] for h in before], k - 1)
            chance = np.maximum(counts - discount, 0) / total[which] + weight[which] * lower
            model.grams.append((gram, chance))
            model.contexts.append((names, weight))
        return model

    def probability(self, hashes: list[np.ndarray], before: list[np.ndarray], order: int) -> np.ndarray:
        """Chance of each symbol after its context, from n-grams of up to ``order`` symbols."""
        chance = np.full(len(hashes[0]), self.floor)
        for k in range(order):
            at, known = _lookup(self.contexts[k][0], before[k])
            chance = np.where(known, self.contexts[k][1][at] * chance, chance)
            at, known = _lookup(self.grams[k][0], hashes[k + 1])
            chance = np.where(known, self.grams[k][1][at], chance)
        return chance


class Languages:
    """Models of several languages; known n-grams of the highest order share one table."""

    def __init__(self, models: dict[str, KneserNey]) -> None:
        self.names = sorted(models)
        self.models = [models[n] for n in self.names]
        self.limits = np.array([m.limit for m in self.models])
        self.table = np.empty(0, np.uint64)
        self.costs = np.empty((0, len(self.names)))

    def share(self, texts: list[str]) -> None:
        """Tabulate the costs of all n-grams in ``texts``, which most texts consist of."""
        symbols, _ = _symbols(texts)
        full = _grams(symbols, ORDER)
        _, first = np.unique(full, return_index=True)
        first = first[symbols[first] > 0]
        self.costs = self._costs(symbols, first)
        order = np.argsort(full[first])
        self.table, self.costs = full[first][order], self.costs[order]
        bits = (8 * len(order)).bit_length()
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.table, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.steps = int(np.diff(np.append(self.starts, len(order))).max())

    def _shared(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like a search in the shared table, begun where hashes with the same first bits stand."""
        if not len(self.table):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        last = len(self.table) - 1
        at = np.minimum(self.starts[keys >> self.shift], last)
        for _ in range(self.steps):
            at = np.minimum(at + (self.table[at] < keys), last)
        return at, self.table[at] == keys

    def _costs(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Minus log chance of the symbols at some positions, for each language."""
        window = np.stack([np.where(at >= k, symbols[at - k], 0) for k in reversed(range(ORDER + 1))])
        hashes = [self._ending(window[1:], k) for k in range(ORDER + 1)]
        before = [self._ending(window[:-1], k) for k in range(ORDER)]
        return np.stack([-np.log(m.probability(hashes, before, ORDER)) for m in self.models], axis=1)

    @staticmethod
    def _ending(window: np.ndarray, order: int) -> np.ndarray:
        out = np.zeros(window.shape[1], np.uint64)
        for k in reversed(range(order)):
            out = (out + window[len(window) - 1 - k] + np.uint64(1)) * _STEP
            out ^= out >> np.uint64(29)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and the number of letters."""
        symbols, text = _symbols(texts)
        real = np.flatnonzero(symbols > 0)
        full = _grams(symbols, ORDER)[real]
        at, known = self._shared(full)
        costs = self.costs[at] if len(self.table) else np.zeros((len(full), len(self.names)))
        if not known.all():
            _, first, which = np.unique(full[~known], return_index=True, return_inverse=True)
            costs[~known] = self._costs(symbols, real[~known][first])[which]
        size = np.bincount(text[real], minlength=len(texts))
        filled = np.flatnonzero(size)
        sums = np.zeros((len(texts), len(self.names)))
        if len(filled):
            sums[filled] = np.add.reduceat(costs, (np.cumsum(size) - size)[filled], axis=0)
        letters = np.bincount(text[symbols > 32], minlength=len(texts))
        return sums / np.maximum(size, 1)[:, None], letters

    def name(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """Language, confidence and whether the text is rejected."""
        if not self.names:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(texts)), best]
        sure = 1 / np.exp(-np.minimum(letters, 50)[:, None] * (entropy - lowest[:, None])).sum(1)
        rejected = lowest > self.limits[best]
        return [
            (self.names[b], float(s), bool(r)) if n else (UNKNOWN, 0.0, True) for b, s, r, n in zip(best, sure, rejected, letters)]


def _fit_language(key: tuple, table: pa.Table) -> pa.Table:
    """Model of one language; every fifth text calibrates its limit."""
    texts = table["text"].to_pylist()
    model = KneserNey.fit([t for i, t in enumerate(texts) if i % 5 or len(texts) < 5])
    checks = texts[::5]
    random = np.random.default_rng(0)
    shuffled = ["".join(random.permutation(list(t))) for t in checks]
    one = Languages({"": model})
    real, noise = (one.entropies(x)[0][:, 0] for x in (checks, shuffled))
    model.limit = max(float(real.max()), float(np.median(real) + np.median(noise)) / 2) if len(texts) >= 5 else np.inf
    return pa.table({"lang": [key[0].as_py()], "model": [pickle.dumps((model, texts))]})


def fit_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> Languages:
    """Fit a model per language on at most ``sample_texts`` texts of each, chosen by hash.

    Rows without a language or letters are not learned from.  Of a text above
    ``SAMPLE_TEXT_CHARS`` characters, ``LONG_TEXT_CHARS`` from its first letter on are.
    """
    ship_package(labelled.sparkSession)
    piece = F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{LONG_TEXT_CHARS - 1}}}", 0)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.when(F.length(text) > SAMPLE_TEXT_CHARS, piece).otherwise(F.col(text)).alias("text"))
    dealt = rows.withColumn("at", F.xxhash64("text"))
    counts = dealt.groupBy("lang").agg(F.count("*").alias("n"))
    likely = dealt.join(F.broadcast(counts), "lang").where(F.expr(f"pmod(at, n) < {4 * sample_texts}"))  # one row per language
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    sample = likely.dropDuplicates(["lang", "at"]).withColumn("nth", nth).where(F.col("nth") <= sample_texts).select("lang", "text")
    fitted = {r.lang: pickle.loads(r.model) for r in sample.groupBy("lang").applyInArrow(_fit_language, "lang string, model binary").collect()}
    languages = Languages({name: model for name, (model, _) in fitted.items()})
    if fitted:
        languages.share([t for _, texts in fitted.values() for t in texts])
    return languages


def name_languages(docs: DataFrame, languages: Languages, text: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1) and rejected to every document.

    Texts without a letter, and null, are ``und`` with score 0 and rejected.
    Whole texts are read, whatever their length; equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [x for _, piece in text_pieces(batch[text], SCORED_BYTES) for x in shared.value.name(piece.to_pylist())]
        columns = list(zip(*found)) or [()] * 3
        return [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))]

    return with_columns(docs, "lang_pred string, score double, rejected boolean", run)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that models do not learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    languages = fit_languages(docs.where(~is_held_out()))
    held_out = F.coalesce(is_held_out(), F.lit(False)).alias("held_out")
    return name_languages(docs.select("doc_id", held_out, "text"), languages).drop("text")

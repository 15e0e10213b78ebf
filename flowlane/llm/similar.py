"""Group documents whose sets of word shingles are nearly equal.

Spark brings together documents that may be similar and joins each of these
sets of candidates in one task.  There are two ways to find candidates.

Very similar sets differ in few tokens.  Hashes deal the tokens of every set
into more parts than similar sets of its size can have differences, so that
such sets have at least one part in common, token for token.  As a part holds
several tokens, other documents hardly ever share one: what is shuffled beyond
one row per part grows with the near copies, not with the words that documents
have in common.

For a lower similarity, parts would hold too few tokens to tell documents
apart.  Two sets with a Jaccard similarity of at least t share a token among
the rarest ``n - ceil(t n) + 1`` of each, and at least k tokens among the
rarest ``n - ceil(t n) + k``.  Documents that share such a prefix token and are
close enough in size are candidates; longer prefixes that must share more
tokens divide them.  Rarity comes from shingle counts over all documents, kept
in a table of hashed slots of fixed size.

Within a task every document chooses how far to lengthen its prefix: longer
ones cost more look-ups, but demand more common tokens before two whole sets
are compared.  Equal sets are compared once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlane.llm.arrow import map_batches, text_pieces, with_columns
from flowlane.llm.components import Groups, connected_components
from flowlane.llm.words import WHITE_SPACE, mix, split_words
from flowlane.session import stored
from flowlane.sources.tables import read_table

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
#: From this similarity on, candidates are found by equal parts.
PARTS_PERCENT = 90
#: Sets are dealt into the same number of parts if the larger one's size lies between the same two bounds.
SIZE_BOUNDS = [1, 2]
while SIZE_BOUNDS[-1] < 1 << 40:
    SIZE_BOUNDS.append(SIZE_BOUNDS[-1] * 8 // 5)
#: Slots of the table of shingle counts, and slots summed together.
SLOTS, SLOT_BLOCK = 1 << 22, 1 << 16
#: How many more prefix tokens, and common ones, a document may ask for.
EXTRA_MATCHES = (0, 1, 3, 7, 15)
#: Shingles that one task joins; larger sets of candidates are joined block by block.
TASK_SHINGLES = 2_000_000
#: Prefix tokens of one set of candidates that are compared in one task; a larger set is not divided.
TASK_PREFIX_TOKENS = 4_000_000
#: Bits of the map that tells which documents have a candidate: 16 MB, whatever the number of documents.
ID_BITS = 1 << 27


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, piece in text_pieces(texts):
        found, bounds = split_words(piece, WHITE_SPACE).shingles(width)
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            yield np.unique(found[a:b])


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(42)).astype(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """A block of counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _unpacked(block: bytes) -> np.ndarray:
    return np.frombuffer(block, f"u{len(block) // SLOT_BLOCK}").astype(np.uint64)


def count_shingles(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Number of shingles in each slot, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for _, piece in text_pieces(batch[text]):
                found, _ = split_words(piece, WHITE_SPACE).shingles(width)
                counts += np.bincount(_slot(found), minlength=SLOTS).astype(np.uint32)
        blocks = counts.reshape(-1, SLOT_BLOCK)
        for i in np.flatnonzero(blocks.any(1)).tolist():
            yield pa.RecordBatch.from_pydict({"block": pa.array([i], pa.int32()), "counts": pa.array([_packed(blocks[i])])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[i] = sums.get(i, np.uint64(0)) + _unpacked(counts.as_py())
        for i, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([i], pa.int32()), "counts": pa.array([_packed(counts)])})

    partial = map_batches(docs.select(text), count, "block int, counts binary")
    total = np.zeros((SLOTS // SLOT_BLOCK, SLOT_BLOCK), np.uint64)
    for row in map_batches(partial.repartition("block"), add, "block int, counts binary").collect():  # 32 MB at most
        total[row.block] = _unpacked(row.counts)
    return total.ravel().astype(np.min_scalar_type(total.max()))


def _least_common(n: np.ndarray | int, percent: int):
    """Tokens that a set of n shares at least with any set that is similar enough."""
    return -(-percent * n // 100)


def _differences(sizes: int, percent: int) -> int:
    """Tokens at most that are in one only of two similar sets whose sizes add up to ``sizes``."""
    return sizes * (100 - percent) // (100 + percent)


def set_parts(tokens: np.ndarray, percent: int) -> np.ndarray:
    """48-bit hashes of parts of a sorted set, at least one of which every similar set has too.

    The parts are runs of hash values.  One difference spoils one part, so a
    set needs one filled part more than it may have differences; where too many
    parts are empty, smaller ones follow, and single tokens last.
    """
    n = len(tokens)
    with np.errstate(over="ignore"):
        mixed = mix(tokens + np.uint64(2))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed, dtype=np.uint64)])
        found = []
        largest = 100 * n // percent
        for size_class in range(bisect_right(SIZE_BOUNDS, n) - 1, bisect_right(SIZE_BOUNDS, largest)):
            end = SIZE_BOUNDS[size_class + 1] - 1
            most = _differences(2 * end, percent)
            needed = _differences(n + min(end, largest), percent) + 1
            salt = np.uint64(size_class + 1)
            for finer in (1, 2, 4):
                parts = finer * (most + 2 + most // 16 if most else 1)
                part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                bounds = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [n]])[: needed + 1]
                found.append(mix(sums[bounds[1:]] - sums[bounds[:-1]] + salt))
                if len(bounds) > needed:
                    break
            else:
                found.append(mix(mixed[: n - _least_common(n, percent) + 1] + salt))
    return (np.concatenate(found) >> np.uint64(16)).astype(np.int64)


def join_sets(sets: list[np.ndarray], percent: int, block: np.ndarray | None = None) -> np.ndarray:
    """Group of each set, where sets with enough similarity are linked; a group is named for its first set.

    With ``block``, only sets of different blocks are compared.
    """
    n = np.array([len(s) for s in sets], np.int64)
    groups = Groups(len(sets))
    if not n.sum():
        return groups.of
    tokens, token, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), n)
    rarity = np.empty(len(tokens), np.int64)
    rarity[np.lexsort((tokens, df))] = np.arange(len(tokens))
    by_rarity = np.lexsort((rarity[token], owner))
    token = token[by_rarity]
    first = np.cumsum(n) - n
    place = np.arange(len(token)) - np.repeat(first, n)
    prefix = n - _least_common(n, percent) + 1

    listed = np.flatnonzero((place < (prefix + EXTRA_MATCHES[-1])[owner]) & (df[token] > 1))
    listed = listed[np.argsort(token[listed], kind="stable")]
    begins = np.searchsorted(token[listed], np.arange(len(tokens) + 1))
    look_ups = np.concatenate([[0], np.cumsum(np.where(df[token] > 1, df[token], 0))])
    scans = np.stack([look_ups[first + np.minimum(prefix + k, n)] - look_ups[first] for k in EXTRA_MATCHES])
    needed = np.array(EXTRA_MATCHES) + 1
    extra = np.array(EXTRA_MATCHES)[(scans + scans // needed[:, None] * n).argmin(0)]  # at most scans / needed sets to compare

    marked = np.zeros(len(tokens), bool)
    for i in np.argsort(n, kind="stable").tolist():
        own = token[first[i]: first[i] + min(prefix[i] + extra[i], n[i])]
        own = own[df[own] > 1]
        if not len(own):
            continue
        found = np.concatenate([listed[a:b] for a, b in zip(begins[own].tolist(), begins[own + 1].tolist())])
        other = owner[found]
        fits = (place[found] < prefix[other] + extra[i]) & (100 * n[other] >= percent * n[i]) & ((n[other] < n[i]) | (other < i) & (n[other] == n[i]))
        if block is not None:
            fits &= block[other] != block[i]
        other, common = np.unique(other[fits], return_counts=True)
        other = other[common >= min(extra[i] + 1, _least_common(n[i], percent))]
        marked[token[first[i]: first[i] + n[i]]] = True
        while len(other := other[groups.of[other] != groups.of[i]]):
            part, other = other[:64], other[64:]
            at = np.arange(n[part].sum()) + np.repeat(first[part] - np.cumsum(n[part]) + n[part], n[part])
            shared = np.add.reduceat(marked[token[at]].astype(np.int64), np.cumsum(n[part]) - n[part])
            similar = part[100 * shared >= percent * (n[part] + n[i] - shared)]
            if len(similar):
                groups.join(i, similar)
        marked[token[first[i]: first[i] + n[i]]] = False
    return groups.of


def share_prefixes(prefixes: list[np.ndarray], n: np.ndarray, percent: int) -> np.ndarray:
    """Group of each document, where those are joined whose longest prefixes share enough tokens to be similar."""
    groups = Groups(len(prefixes))
    size = np.array([len(p) for p in prefixes])
    _, token, df = np.unique(np.concatenate(prefixes), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(prefixes)), size)
    common = np.flatnonzero(df[token] > 1)
    token, owner = token[common], owner[common]
    first = np.searchsorted(owner, np.arange(len(prefixes) + 1))
    listed = np.argsort(token, kind="stable")
    begins = np.searchsorted(token[listed], np.arange(len(df) + 1))
    needed = np.minimum(EXTRA_MATCHES[-1] + 1, _least_common(n, percent))
    for i in range(len(prefixes)):
        own = token[first[i]: first[i + 1]]
        if len(own) < needed[i]:
            continue
        other = owner[np.concatenate([listed[a:b] for a, b in zip(begins[own].tolist(), begins[own + 1].tolist())])]
        other, shared = np.unique(other[(n[other] <= n[i]) & (100 * n[other] >= percent * n[i])], return_counts=True)
        other = other[(shared >= needed[i]) & (groups.of[other] != groups.of[i])]
        if len(other):
            groups.join(i, other)
    return groups.of


def _rarest(tokens: np.ndarray, counts: np.ndarray, percent: int, extra: int = 0) -> np.ndarray:
    """The tokens of a set among which every similar set has one too, or ``extra`` more, if there are so many."""
    if not len(tokens):
        return tokens
    return tokens[np.lexsort((tokens, counts[_slot(tokens)]))[: len(tokens) - _least_common(len(tokens), percent) + 1 + extra]]


def _with_rare_shingles(rows: DataFrame, counts: Broadcast, width: int, percent: int) -> DataFrame:
    """Sets of documents (id, cell) outside which no document has a similar one.

    Of all documents with one rare token, those next to each other in size are
    linked if they are close enough; so all that may be similar are.
    """

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in text_pieces(batch["text"]):
                sets = list(shingle_sets(piece, width))
                found = [_rarest(s, counts.value, percent) for s in sets]
                times = [len(f) for f in found]
                yield pa.RecordBatch.from_pydict({
                    "token": (np.concatenate(found) >> np.uint64(16)).astype(np.int64),
                    "n": np.repeat(np.array([len(s) for s in sets], np.int64), times),
                    "id": np.repeat(batch["id"].slice(first, len(piece)).to_numpy(), times)})

    by_size = Window.partitionBy("token").orderBy("n", "id")
    near = F.lag("n").over(by_size) * 100 >= F.col("n") * percent
    pairs = map_batches(rows, rare, "token bigint, n bigint, id bigint").select(
        F.col("id").alias("a"), F.when(near, F.lag("id").over(by_size)).alias("b"))
    return connected_components(pairs).withColumnRenamed("component", "cell")


def _narrowed(cells: DataFrame, rows: DataFrame, counts: Broadcast, width: int, percent: int) -> DataFrame:
    """Divide sets of candidates (id, n, cell) by longer prefixes with more common tokens; lone documents go."""
    longest = F.expr(f"least(n, n - (n * {percent} + 99) div 100 + {1 + EXTRA_MATCHES[-1]})")
    large = cells.groupBy("cell").agg((F.sum(longest) > TASK_PREFIX_TOKENS).alias("large"))
    sized = stored(cells.join(large, "cell"), "sized-candidates")

    def prefixes(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [_rarest(s, counts.value, percent, EXTRA_MATCHES[-1]) for s in shingle_sets(batch["text"], width)]
        return [pa.array([f.tobytes() for f in found], pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def divide() -> pa.RecordBatch:
            ids, n, found = (list(x) for x in zip(*held))
            ids, of = np.array(ids, np.int64), share_prefixes(found, np.array(n), percent)
            kept = np.bincount(of, minlength=len(of))[of] > 1
            return pa.RecordBatch.from_pydict({"id": ids[kept], "n": np.array(n, np.int64)[kept], "cell": ids[of][kept]})

        held, size, last = [], 0, None
        for batch in batches:
            for name, n, cell, prefix in zip(*(batch[c].to_pylist() for c in ("id", "n", "cell", "prefix"))):
                if cell != last and size > TASK_PREFIX_TOKENS // 32:
                    yield divide()
                    held, size = [], 0
                last = cell
                held.append((name, n, np.frombuffer(prefix, np.uint64)))
                size += len(held[-1][2])
        if held:
            yield divide()

    small = sized.where(~F.col("large")).drop("large")
    described = with_columns(_likely_in(rows, small), "prefix binary", prefixes).drop("text")
    together = small.join(described, "id").repartition("cell").sortWithinPartitions("cell")
    return map_batches(together, run, "id bigint, n bigint, cell bigint").unionByName(sized.where("large").select("id", "n", "cell"))


def _with_equal_parts(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets of documents (id, cell) outside which no document has a similar one."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in text_pieces(batch["text"]):
                found = [set_parts(s, percent) if len(s) else np.empty(0, np.int64) for s in shingle_sets(piece, width)]
                ids = batch["id"].slice(first, len(piece)).to_numpy()
                yield pa.RecordBatch.from_pydict({"part": np.concatenate(found), "id": np.repeat(ids, [len(f) for f in found])})

    first = F.min("id").over(Window.partitionBy("part"))
    same = map_batches(rows, parts, "part bigint, id bigint").select(F.col("id").alias("a"), first.alias("b"))
    return connected_components(same).withColumnRenamed("component", "cell")


def _likely_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in ``ids``, and the few that share a bit with one; spares the texts of all others a shuffle."""

    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(ID_BITS))

    marked = ids.select(F.bitmap_bucket_number(bit("id")).alias("part"), F.bitmap_bit_position(bit("id")).alias("bit"))
    maps = marked.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    place = F.bitmap_bit_position(bit("id"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(maps), (F.bitmap_bucket_number(bit("id")) == F.col("part")) & is_set, "left_semi")


def _described(rows: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Size and key of every document's set (id, n, key), and the distinct sets that are not empty, by their smallest id."""

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, keys = [], []
        for tokens in shingle_sets(batch["text"], width):
            sizes.append(len(tokens))
            with np.errstate(over="ignore"):
                keys.append(mix(tokens).sum(dtype=np.uint64).tobytes() + mix(tokens + np.uint64(1)).sum(dtype=np.uint64).tobytes())
        return [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())]

    described = stored(with_columns(rows, "n bigint, key binary", describe).drop("text"), "shingle-sets")
    return described, stored(described.where("n > 0 AND id IS NOT NULL").groupBy("n", "key").agg(
        F.min(F.col("id").cast("bigint")).alias("id")), "distinct-sets")


def _candidates(rows: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The distinct sets that may have a similar one (id, n, cell), with all of these in the same cell."""
    rows = rows.where("id IS NOT NULL").select(F.col("id").cast("bigint"), "text")
    distinct = _likely_in(rows, sets)
    if percent >= PARTS_PERCENT:
        return stored(_with_equal_parts(distinct, width, percent).join(sets.select("id", "n"), "id"), "candidates")
    counts = rows.sparkSession.sparkContext.broadcast(count_shingles(rows, "text", width))
    cells = _with_rare_shingles(distinct, counts, width, percent).join(sets.select("id", "n"), "id")
    return stored(_narrowed(cells, rows, counts, width, percent), "candidates")


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Documents link when their shingle sets have a Jaccard similarity of
    ``percent`` or more.  Words are what white space separates, A-Z as a-z.  A
    text of fewer than ``width`` words is one shingle; one without words, or
    null, has none and links with nothing, and so does a document with a null
    id.  Ids should be unique whole numbers; rows that share one are treated
    as linked.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    described, sets = _described(rows, width)
    cells = _candidates(rows, sets, width, percent)
    blocks = cells.groupBy("cell").agg(F.ceil(F.sum("n") / task_shingles).alias("blocks"))
    dealt = cells.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).select(
        "id", "cell", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        F.col("id").alias("set"), "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    texts = dealt.join(_likely_in(rows, cells), F.col("set") == F.col("id")).select("set", "cell", "block", "low", "high", "text")
    links = map_batches(texts.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high"),
                        _join_cells(width, percent, task_shingles), "a bigint, b bigint")
    joined = connected_components(links)

    whole = sets.join(joined, "id", "left").select(F.col("n").alias("_n"), F.col("key").alias("_key"), F.coalesce("component", "id").alias("component"))
    out = described.join(whole, (F.col("n") == F.col("_n")) & (F.col("key") == F.col("_key")) & F.col("id").isNotNull(), "left")
    return out.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _join_cells(width: int, percent: int, task_shingles: int):
    """Joins the documents of whole cells; small cells are joined together."""

    def link(held: list[tuple]) -> pa.RecordBatch:
        ids, blocks, pair, sets = zip(*held)
        of = join_sets(list(sets), percent, np.array(blocks) if pair[0] else None)
        ids = np.array(ids, np.int64)
        return pa.RecordBatch.from_pydict({"a": ids, "b": ids[of]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, cell = [], 0, None
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("cell", "low", "high", "set", "block")))
            for (c, low, high, name, block), tokens in zip(keys, shingle_sets(batch["text"], width)):
                if cell != (c, low, high) and held and (size > task_shingles // 4 or low != high or held[0][2]):
                    yield link(held)
                    held, size = [], 0
                cell = (c, low, high)
                held.append((name, block, low != high, tokens))
                size += len(tokens)
        if held:
            yield link(held)

    return run


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, over the whole table."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)

"""Seeded ranking, exact stratified splits and fixed-size samples.

All of these rest on one primitive, :func:`rank_in_strata`: rank the rows of
every stratum (e.g. dataset x label) in a pseudo-random order given by a
seeded 64-bit hash of the row's identity columns.

A plain ``row_number()`` over ``partitionBy(stratum)`` would sort each stratum
in a single task; with one dataset and label holding a third of all rows that
task would hold a third of the table.  Instead the high bits of the hash cut
every stratum into buckets (the hash order is preserved across buckets):

1. count rows per (stratum, bucket) -- a small table of at most
   ``strata x 2**bucket_bits`` rows, pre-aggregated on the map side;
2. prefix-sum those counts per stratum into bucket offsets (a window over
   the small table);
3. rank rows within their bucket and add its offset.

Splits and samples only need to know on which side of a limit a row's rank
lies.  A sample shuffles and ranks just the rows of the bucket where its limit
falls.  A split writes each row's stratum and hash to a narrow table first and
finds there the exact hash at which each limit falls; the rows themselves are
then read once, compared with it and never shuffled.  The limits, one row per
stratum, are broadcast.  The result depends only on the row identities and the
seed, never on file order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlane.session import stored
from flowlane.sources.catalog import LABEL

DEFAULT_SEED = 42
DEFAULT_TRAIN = 0.60
DEFAULT_VAL = 0.15
DEFAULT_BUCKET_BITS = 16
SPLITS = ("train", "val", "test")

_ORDER = "_order_key"
_BUCKET = "_bucket"
_COUNT = "_bucket_rows"
_OFFSET = "_bucket_offset"
_TOTAL = "_stratum_rows"
_NO_BUCKET = -(1 << 62)


def seeded_order_key(seed: int, id_cols: Sequence[str]) -> Column:
    """A 64-bit pseudo-random sort key of the identity columns, changed by the seed."""
    return F.xxhash64(F.lit(f"seed:{seed}"), *[F.col(c) for c in id_cols])


def _keyed(df: DataFrame, id_cols: Sequence[str], seed: int, bucket_bits: int) -> DataFrame:
    """Add the seeded sort key and its bucket; buckets are in the order of the keys."""
    if not 0 <= bucket_bits <= 24:
        raise ValueError("bucket_bits must lie in 0..24")
    keyed = df.withColumn(_ORDER, seeded_order_key(seed, id_cols))
    bucket = F.shiftright(F.col(_ORDER), 64 - bucket_bits) if bucket_bits else F.lit(0).cast("bigint")
    return keyed.withColumn(_BUCKET, bucket)


def _bucket_offsets(keyed: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Rows in all earlier buckets, for each stratum and bucket, with the stratum's size."""
    counts = keyed.groupBy(*strata, _BUCKET).agg(F.count(F.lit(1)).alias(_COUNT))
    stratum = Window.partitionBy(*strata)
    before = stratum.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *strata, _BUCKET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET), F.sum(_COUNT).over(stratum).alias(_TOTAL))


def rank_in_strata(
    df: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    rank_col: str = "class_rank",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Add a 1-based seeded rank within each stratum.

    Rows with equal identity (exact copies) get distinct, adjacent ranks.
    """
    strata = list(strata)
    keyed = _keyed(df, id_cols, seed, bucket_bits)
    within = Window.partitionBy(*strata, _BUCKET).orderBy(_ORDER, *id_cols)
    offsets = _bucket_offsets(keyed, strata).drop(_TOTAL)
    ranked = keyed.join(offsets, [*strata, _BUCKET], "inner")
    ranked = ranked.withColumn(rank_col, (F.col(_OFFSET) + F.row_number().over(within)).cast("bigint"))
    return ranked.drop(_ORDER, _BUCKET, _OFFSET)


def _cut_buckets(keyed: DataFrame, strata: Sequence[str], limits: Sequence[Column]) -> DataFrame:
    """Per stratum and limit i, the bucket ``_cut{i}`` that holds the rank ``limits[i]`` and ``_take{i}``, the rows it gives.

    Limits are expressions of the stratum's size.  Earlier buckets lie below
    the limit as a whole, later ones above it.  One row per stratum.
    """
    offsets = _bucket_offsets(keyed, strata)
    columns = []
    for i, limit in enumerate(limits):
        last = F.max(F.when(F.col(_OFFSET) < limit, F.struct(F.col(_BUCKET).alias("b"), (limit - F.col(_OFFSET)).alias("n"))))
        columns += [F.coalesce(last["b"], F.lit(_NO_BUCKET)).alias(f"_cut{i}"), F.coalesce(last["n"], F.lit(0)).alias(f"_take{i}")]
    return offsets.groupBy(*strata).agg(*columns)


def _cut_keys(narrow: DataFrame, strata: Sequence[str], limits: Sequence[Column]) -> DataFrame:
    """Per stratum and limit i, the sort key ``_key{i}`` of the row ranked ``limits[i]``.

    Several rows may share that key: ``_part{i}`` of the ``_same{i}`` rows lie
    within the limit.  All are null where the limit is 0.  One row per stratum.
    """
    cuts = _cut_buckets(narrow, strata, limits)
    near = narrow.join(F.broadcast(cuts), list(strata)).where(
        " OR ".join(f"{_BUCKET} = _cut{i}" for i in range(len(limits))))
    bounds = [f"{name}{i}" for i in range(len(limits)) for name in ("_cut", "_take")]
    keys = near.groupBy(*strata, *bounds, _BUCKET, _ORDER).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.partitionBy(*strata, _BUCKET).orderBy(_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    keys = keys.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
    last = [
        F.max(F.when((F.col(_BUCKET) == F.col(f"_cut{i}")) & (F.col(_OFFSET) < F.col(f"_take{i}")), F.struct(
            F.col(_ORDER).alias("key"), (F.col(f"_take{i}") - F.col(_OFFSET)).alias("part"), F.col(_COUNT).alias("same")))).alias(f"_last{i}")
        for i in range(len(limits))]
    found = keys.groupBy(*strata).agg(*last)
    columns = [F.col(f"_last{i}.{name}").alias(f"_{name}{i}") for i in range(len(limits)) for name in ("key", "part", "same")]
    return cuts.select(*strata).join(found, list(strata), "left").select(*strata, *columns)


def validate_fractions(train: float, val: float) -> tuple[Decimal, Decimal]:
    """Exact decimal fractions; reject negatives or a sum above 1."""
    t, v = Decimal(str(train)), Decimal(str(val))
    if t < 0 or v < 0:
        raise ValueError(f"split fractions must not be negative: train={train}, val={val}")
    if t + v > 1:
        raise ValueError(f"split fractions sum above 1: train={train} + val={val}")
    return t, v


def cut_expressions(total: Column, train: float, val: float) -> tuple[Column, Column]:
    """floor(n * train) and floor(n * (train + val)) in exact decimal arithmetic."""
    t, v = validate_fractions(train, val)
    n = total.cast("decimal(20,0)")
    train_max = F.floor(n * F.lit(t)).cast("bigint")
    val_max = F.floor(n * F.lit(t + v)).cast("bigint")
    return train_max, val_max


def class_sizes(clean: DataFrame, strata: Sequence[str] = ("dataset", LABEL)) -> DataFrame:
    """Every row with ``class_total``: the number of rows of its stratum."""
    sizes = clean.groupBy(*strata).agg(F.count(F.lit(1)).alias("class_total"))
    return clean.join(F.broadcast(sizes), list(strata), "inner")  # one row per class


def split_cut_points(
    clean: DataFrame,
    train: float = DEFAULT_TRAIN,
    val: float = DEFAULT_VAL,
    strata: Sequence[str] = ("dataset", LABEL),
) -> DataFrame:
    """Per stratum: class_total n, train_max = floor(n*train), val_max = floor(n*(train+val))."""
    sizes = clean.groupBy(*strata).agg(F.count(F.lit(1)).alias("class_total"))
    train_max, val_max = cut_expressions(F.col("class_total"), train, val)
    return sizes.select(*strata, "class_total", train_max.alias("train_max"), val_max.alias("val_max"))


def assign_splits(
    clean: DataFrame,
    id_cols: Sequence[str] = ("flow_id", "dataset"),
    strata: Sequence[str] = ("dataset", LABEL),
    train: float = DEFAULT_TRAIN,
    val: float = DEFAULT_VAL,
    seed: int = DEFAULT_SEED,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Every row with ``split`` in train / val / test, exact per stratum.

    Ranks up to floor(n*train) are train, up to floor(n*(train+val)) val, the
    rest test, so rounding remainders go to test.
    """
    strata = list(strata)
    keyed = _keyed(clean, id_cols, seed, bucket_bits)
    narrow = stored(keyed.select(*strata, _ORDER, _BUCKET), "split-keys")
    cuts = stored(_cut_keys(narrow, strata, cut_expressions(F.col(_TOTAL), train, val)), "split-cuts")
    rows = keyed.join(F.broadcast(cuts), strata, "inner")
    key = F.col(_ORDER)

    def split(place: Column) -> Column:
        """The split of the row at ``place`` among those that share its key."""
        within = [(key < F.col(f"_key{i}")) | (key == F.col(f"_key{i}")) & (place <= F.col(f"_part{i}")) for i in (0, 1)]
        return F.when(within[0], F.lit("train")).when(within[1], F.lit("val")).otherwise(F.lit("test"))

    if cuts.where("_part0 < _same0 OR _part1 < _same1").isEmpty():
        return rows.select(*clean.columns, split(F.lit(0)).alias("split"))
    # A limit falls between copies of one row: these few are ranked.
    divided = F.coalesce((key == F.col("_key0")) & F.expr("_part0 < _same0") | (key == F.col("_key1")) & F.expr("_part1 < _same1"), F.lit(False))
    place = F.row_number().over(Window.partitionBy(*strata, _ORDER).orderBy(*id_cols))
    copies = rows.where(divided).withColumn("_place", place).select(*clean.columns, split(F.col("_place")).alias("split"))
    return rows.where(~divided).select(*clean.columns, split(F.lit(0)).alias("split")).unionByName(copies)


def split_sizes(cut_points: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per dataset, split and label that the cut points give."""
    sizes = (F.col("train_max"), F.col("val_max") - F.col("train_max"), F.col("class_total") - F.col("val_max"))
    cells = F.array(*[F.struct(F.lit(s).alias("split"), n.alias("rows")) for s, n in zip(SPLITS, sizes)])
    return cut_points.select("dataset", label, F.inline(cells))


def extract_split(split_df: DataFrame, dataset: str, split: str, columns: Sequence[str]) -> DataFrame:
    """One split of one dataset with only the given (clean) columns."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {', '.join(SPLITS)}")
    return split_df.where((F.col("dataset") == dataset) & (F.col("split") == split)).select(*columns)


def _split_cells(datasets: DataFrame, label: str) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(s).alias("split"), F.lit(c).cast("tinyint").alias(label))
        for s in SPLITS for c in (0, 1)
    ])
    return datasets.select("dataset", F.inline(cells))


def split_audit(split_df: DataFrame, datasets: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per (dataset, split, label) with the split's total; empty cells give 0.

    ``datasets`` holds the dataset keys to report (one row each).
    """
    return audit_sizes(split_df.groupBy("dataset", "split", label).agg(F.count(F.lit(1)).alias("rows")), datasets, label)


def audit_sizes(counts: DataFrame, datasets: DataFrame, label: str = LABEL) -> DataFrame:
    """Like :func:`split_audit`, from rows per dataset, split and label."""
    cells = _split_cells(datasets, label).join(counts, ["dataset", "split", label], "left").fillna(0, ["rows"])
    per_split = Window.partitionBy("dataset", "split")
    return cells.select(
        "dataset", "split", label,
        F.col("rows").cast("bigint").alias("rows"),
        F.sum("rows").over(per_split).cast("bigint").alias("split_rows"),
    )


def class_weights(train_counts: DataFrame, datasets: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights n / (2 * n_c) from per-(dataset, label) train counts, for the listed ``datasets``.

    Fails naming every dataset whose training rows lack a class.
    """
    per_dataset = datasets.select("dataset").join(train_counts, "dataset", "left").groupBy("dataset").agg(
        F.sum(F.when(F.col(label) == 0, F.col("rows")).otherwise(0)).alias("n0"),
        F.sum(F.when(F.col(label) == 1, F.col("rows")).otherwise(0)).alias("n1"),
    )
    lacking = [r["dataset"] for r in per_dataset.where("n0 = 0 OR n1 = 0").select("dataset").collect()]
    if lacking:
        raise ValueError(f"training split lacks a class in dataset(s): {', '.join(sorted(lacking))}")
    entries = F.array(
        F.struct(F.lit(0).cast("tinyint").alias(label), F.col("n0").alias("train_rows_class")),
        F.struct(F.lit(1).cast("tinyint").alias(label), F.col("n1").alias("train_rows_class")),
    )
    out = per_dataset.select("dataset", (F.col("n0") + F.col("n1")).alias("train_rows"), F.inline(entries))
    return out.select(
        "dataset", label,
        F.col("train_rows_class").cast("bigint").alias("train_rows_class"),
        F.col("train_rows").cast("bigint").alias("train_rows"),
        (F.col("train_rows") / (F.lit(2.0) * F.col("train_rows_class"))).alias("class_weight"),
    )


def split_leakage_audit(
    split_df: DataFrame, datasets: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Per listed dataset: train rows, test rows and distinct (features, label) vectors found in both.

    Grouping by the full vector is exact; partial aggregation on the map side
    collapses repeated vectors before the shuffle.
    """
    vec = [*features, label]
    per_vector = (
        split_df.where(F.col("split").isin("train", "test"))
        .groupBy("dataset", *vec)
        .agg(
            F.count_if(F.col("split") == "train").alias("n_train"),
            F.count_if(F.col("split") == "test").alias("n_test"),
        )
    )
    found = per_vector.groupBy("dataset").agg(
        F.sum("n_train").cast("bigint").alias("train_rows"),
        F.sum("n_test").cast("bigint").alias("test_rows"),
        F.count_if((F.col("n_train") > 0) & (F.col("n_test") > 0)).cast("bigint").alias("shared_vectors"),
    )
    return datasets.select("dataset").join(found, "dataset", "left").fillna(0)


def fixed_size_sample(
    raw: DataFrame,
    size: int = 40_000,
    seed: int = DEFAULT_SEED,
    strata: Sequence[str] = ("dataset",),
    id_cols: Sequence[str] = ("flow_id", "dataset"),
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Exactly min(size, n) rows per stratum, uniform without replacement, repeatable.

    The rows with the ``size`` smallest seeded hashes are kept; rows of
    later buckets are dropped while the table is scanned.  Columns and values are unchanged.
    """
    if size < 0:
        raise ValueError("sample size must not be negative")
    strata = list(strata)
    keyed = _keyed(raw, id_cols, seed, bucket_bits)
    cuts = F.broadcast(_cut_buckets(keyed, strata, [F.lit(size).cast("bigint")]))
    likely = keyed.join(cuts, strata, "inner").where(F.col(_BUCKET) <= F.col("_cut0"))
    place = F.row_number().over(Window.partitionBy(*strata, _BUCKET).orderBy(_ORDER, *id_cols))
    kept = likely.withColumn("_place", place).where((F.col(_BUCKET) < F.col("_cut0")) | (F.col("_place") <= F.col("_take0")))
    return kept.select(*raw.columns)


def assign_row_ids(raw: DataFrame) -> DataFrame:
    """Add ``row_id``: unique per stored row, stable when the same files are read again.

    Built from the scan's file metadata: the file's position among the sorted
    paths (high bits) and the row's index inside the file (low 36 bits).  The
    per-file table is one row per input file.
    """
    meta = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = meta.select("_file").distinct()
    files = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).alias("_file_no"))
    with_ids = meta.join(F.broadcast(files), "_file", "inner")
    row_id = F.shiftleft(F.col("_file_no").cast("bigint"), 36) + F.col("_row")
    return with_ids.select(row_id.alias("row_id"), *raw.columns)

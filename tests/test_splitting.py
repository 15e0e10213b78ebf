"""Seeded ranks, exact stratified splits and fixed-size samples."""

import pytest
from pyspark.sql import functions as F

from flowlane.operators import splitting

SIZES = {1: (0, 0, 1), 2: (1, 0, 1), 3: (1, 1, 1), 4: (2, 1, 1), 7: (4, 1, 2), 10: (6, 1, 3), 100: (60, 15, 25)}


def _strata(spark):
    rows = []
    fid = 0
    for n in SIZES:
        for _ in range(n):
            fid += 1
            rows.append((fid, f"d{n}", 1, float(fid)))
    # exact copies: same flow id and values, must both be kept and ranked
    rows += [(5000, "d100", 0, 1.0), (5000, "d100", 0, 1.0)]
    return spark.createDataFrame(rows, "flow_id bigint, dataset string, Label tinyint, x double")


def test_split_sizes_follow_the_cut_points(spark):
    out = splitting.assign_splits(_strata(spark)).where("Label = 1")
    got = {(r.dataset, r.split): r["count"] for r in out.groupBy("dataset", "split").count().collect()}
    for n, (tr, va, te) in SIZES.items():
        d = f"d{n}"
        assert (got.get((d, "train"), 0), got.get((d, "val"), 0), got.get((d, "test"), 0)) == (tr, va, te)


@pytest.mark.parametrize("bits", [0, 3, 16])
def test_ranks_are_a_permutation_and_independent_of_layout(spark, bits):
    df = _strata(spark)
    base = splitting.rank_in_strata(df, ["dataset", "Label"], ["flow_id", "dataset"], 42, bucket_bits=16)
    other = splitting.rank_in_strata(df.repartition(7), ["dataset", "Label"], ["flow_id", "dataset"], 42, bucket_bits=bits)
    a = sorted((r.flow_id, r.dataset, r.class_rank) for r in base.collect())
    b = sorted((r.flow_id, r.dataset, r.class_rank) for r in other.collect())
    assert a == b
    per = base.groupBy("dataset", "Label").agg(F.count("*").alias("n"), F.min("class_rank").alias("lo"),
                                               F.max("class_rank").alias("hi"), F.count_distinct("class_rank").alias("k"))
    for r in per.collect():
        assert (r.lo, r.hi, r.k) == (1, r.n, r.n)


def test_seed_changes_the_order(spark):
    df = _strata(spark).where("dataset = 'd100'")
    r1 = [r.flow_id for r in splitting.rank_in_strata(df, ["dataset"], ["flow_id"], 1).orderBy("class_rank").collect()]
    r2 = [r.flow_id for r in splitting.rank_in_strata(df, ["dataset"], ["flow_id"], 2).orderBy("class_rank").collect()]
    assert sorted(r1) == sorted(r2) and r1 != r2


def test_fraction_validation():
    with pytest.raises(ValueError):
        splitting.validate_fractions(-0.1, 0.2)
    with pytest.raises(ValueError):
        splitting.validate_fractions(0.7, 0.31)
    t, v = splitting.validate_fractions(0.7, 0.1)
    assert t + v == 1 - splitting.validate_fractions(0.2, 0.0)[0]


def test_decimal_cut_points(spark):
    df = spark.createDataFrame([(i, "d", 1) for i in range(90)], "flow_id bigint, dataset string, Label int")
    r = splitting.split_cut_points(df, 0.7, 0.0).first()
    assert (r.class_total, r.train_max) == (90, 63)


def test_fixed_size_sample_is_exact_and_repeatable(spark):
    df = spark.range(0, 1000).select(
        F.col("id").alias("flow_id"), F.when(F.col("id") < 700, "big").otherwise("small").alias("dataset")
    )
    s1 = splitting.fixed_size_sample(df, size=250, seed=42)
    s2 = splitting.fixed_size_sample(df.repartition(5), size=250, seed=42, bucket_bits=4)
    counts = {r.dataset: r["count"] for r in s1.groupBy("dataset").count().collect()}
    assert counts == {"big": 250, "small": 250}
    assert sorted(s1.collect()) == sorted(s2.collect())
    small = splitting.fixed_size_sample(df, size=5000)
    assert small.count() == 1000


def test_class_weights_fail_when_a_class_or_a_whole_dataset_is_missing(spark):
    counts = spark.createDataFrame([("d", 1, 7), ("e", 0, 5), ("e", 1, 5)], "dataset string, Label int, rows bigint")
    datasets = spark.createDataFrame([("d",), ("e",), ("empty",)], "dataset string")
    with pytest.raises(ValueError, match="d, empty"):
        splitting.class_weights(counts, datasets)


def test_class_weights_are_balanced(spark):
    counts = spark.createDataFrame([("d", 0, 6), ("d", 1, 4)], "dataset string, Label int, rows bigint")
    w = {r.Label: r.class_weight for r in splitting.class_weights(counts, counts.select("dataset").distinct()).collect()}
    assert w == pytest.approx({0: 10 / 12, 1: 10 / 8})


def test_splits_follow_the_seeded_rank_even_among_copies(spark):
    df = spark.createDataFrame([(i // 3, "d", i % 2) for i in range(600)], "flow_id bigint, dataset string, Label int")
    for bits in (0, 3, 16):
        got = splitting.assign_splits(df, bucket_bits=bits).groupBy("Label", "split").count().collect()
        assert {(r.Label, r.split): r["count"] for r in got} == {
            (c, s): n for c in (0, 1) for s, n in (("train", 180), ("val", 45), ("test", 75))}
    ranked = splitting.rank_in_strata(df, ["dataset", "Label"], ["flow_id", "dataset"])
    train = splitting.assign_splits(df).where("split = 'train'").select("flow_id", "Label")
    assert sorted(train.collect()) == sorted(ranked.where("class_rank <= 180").select("flow_id", "Label").collect())


def test_row_ids_are_unique_and_stable(spark, small_dir):
    from flowlane.plans import preparation

    a = preparation.assign_row_ids(spark, small_dir)
    b = preparation.assign_row_ids(spark, small_dir)
    assert a.select("row_id").distinct().count() == a.count()
    assert sorted(a.collect()) == sorted(b.collect())


def test_limit_between_copies_of_one_row(spark):
    """Copies share one sort key; each split still gets its exact size."""
    df = spark.createDataFrame([(7, "a", 1)] * 10 + [(i, "a", 0) for i in range(20)], "flow_id bigint, dataset string, Label tinyint")
    got = {(r.Label, r.split): r["count"] for r in splitting.assign_splits(df).groupBy("Label", "split").count().collect()}
    assert got == {(1, "train"): 6, (1, "val"): 1, (1, "test"): 3, (0, "train"): 12, (0, "val"): 3, (0, "test"): 5}

"""Cleaning rules on small hand-made rows (all values are text, as in raw exports).

The rows below are made up for the test.
"""

from pyspark.sql import functions as F

from flowlane.operators import cleaning, profile

ROWS = [
    # id, a, b, Label, other, kept
    (1, "1", "2.5", "0", None, True),
    (2, "1", "2.5", "0", "x", True),
    (3, " 2.5 ", "-3", "1.0", "x", True),
    (4, "1", "2", "0.4", "x", True),
    (5, "1e300", "2", "1", "x", True),
    (6, None, "2", "1", "x", False),
    (7, "n/a", "2", "1", "x", False),
    (8, "nan", "2", "1", "x", False),
    (9, "1", "-Infinity", "0", "x", False),
    (10, "1", "2", "2", "x", False),
    (11, "1", "2", "300", "x", False),
    (12, "1", "2", None, "x", False),
]


def _raw(spark):
    return spark.createDataFrame(
        [(r[0], "d", r[1], r[2], r[3], r[4]) for r in ROWS],
        "flow_id bigint, dataset string, a string, b string, Label string, other string",
    )


def test_clean_keeps_exactly_the_clean_rows(spark):
    clean = cleaning.clean_flows(_raw(spark), ["a", "b"])
    assert sorted(r.flow_id for r in clean.collect()) == [r[0] for r in ROWS if r[5]]
    assert clean.columns == ["flow_id", "dataset", "a", "b", "Label"]
    row3 = clean.where("flow_id = 3").first()
    assert (row3.a, row3.b, row3.Label) == (2.5, -3.0, 1)
    assert clean.where("flow_id = 4").first().Label == 0
    assert clean.where("flow_id = 5").first().a == 1e300


def test_label_conversion_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, "d", v) for v in ["1.0", "0.4", "0.5", " 1", "-0.5", "2.5", "300", "-129", "attack", "", None, "NaN", "-1"]],
        "flow_id bigint, dataset string, Label string",
    )
    got = [r.Label for r in cleaning.cast_label(df).collect()]
    assert got == [1, 0, 1, 1, -1, 3, None, None, None, None, None, None, -1]


def test_feature_conversion_of_text_and_numbers(spark):
    df = spark.createDataFrame(
        [(1, "d", t, 7, 1.5, "0") for t in ["7.0", " 91.126", "n/a", "", "NaN", "unknown", "1e3", "inf", "-Infinity"]],
        "flow_id bigint, dataset string, t string, i bigint, x double, Label string",
    )
    rows = cleaning.cast_features(df, ["t", "i", "x"]).collect()
    vals = [r.t for r in rows]
    assert vals[:2] == [7.0, 91.126]
    assert vals[2] is None and vals[3] is None and vals[5] is None
    assert vals[4] != vals[4]
    assert vals[6] == 1000.0 and vals[7] is None and vals[8] is None
    assert all(r.i == 7.0 and r.x == 1.5 and r.Label == "0" for r in rows)


def test_cleaning_is_idempotent(spark):
    once = cleaning.clean_flows(_raw(spark), ["a", "b"])
    twice = cleaning.clean_flows(once, ["a", "b"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_incomplete_and_nonfinite_filters(spark):
    raw = _raw(spark)
    incomplete = {r.flow_id for r in cleaning.drop_incomplete_rows(raw, ["a", "b"]).collect()}
    nonfinite = {r.flow_id for r in cleaning.drop_nonfinite_rows(raw, ["a", "b"]).collect()}
    assert incomplete == {1, 2, 3, 4, 5, 8, 10}
    assert nonfinite == {1, 2, 3, 4, 5, 10, 11, 12}


def test_cleaning_impact_counts_and_empty_datasets(spark):
    datasets = spark.createDataFrame([("d",), ("empty",)], "dataset string")
    rep = {r.dataset: r for r in profile.cleaning_impact(_raw(spark), datasets, ["a", "b"]).collect()}
    d = rep["d"]
    assert (d.rows_before, d.rows_after, d.rows_removed) == (12, 5, 7)
    assert abs(d.pct_removed - 58.333333333) < 1e-6
    assert (d.normal_after, d.attack_after) == (3, 2)
    e = rep["empty"]
    assert (e.rows_before, e.rows_after, e.pct_removed) == (0, 0, 0.0)


def test_missing_feature_columns_are_named_together(spark):
    try:
        cleaning.select_features(_raw(spark), ["a", "zz1", "zz2"])
    except ValueError as err:
        assert "zz1" in str(err) and "zz2" in str(err)
    else:
        raise AssertionError("expected a ValueError")


def test_feature_dirt_counts(spark):
    catalog = spark.createDataFrame([("a", 0), ("b", 1)], "feature string, position int")
    rep = {r.feature: r for r in profile.feature_dirt_report(_raw(spark), catalog, ["a", "b"]).collect()}
    assert (rep["a"].null_rows, rep["a"].unparsable_rows, rep["a"].nonfinite_rows) == (1, 1, 1)
    assert (rep["b"].null_rows, rep["b"].unparsable_rows, rep["b"].nonfinite_rows) == (0, 1, 0)
    assert rep["a"].total_rows == 12 and rep["b"].position == 1

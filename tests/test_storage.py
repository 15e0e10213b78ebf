"""CSV and Parquet round trips of awkward values."""

import math

from flowlane.session import scratch_path
from flowlane.sources import files


def test_csv_round_trip_of_odd_values(spark):
    # made-up rows with awkward text and special doubles
    rows = [
        (1, " lead", 1.0000000000000002, "a,b;c"),
        (2, "trail ", float("nan"), 'quote "x"'),
        (3, "zero​width", float("inf"), None),
        (4, "", float("-inf"), "y" * 500),
        (5, None, -0.0, "z"),
    ]
    df = spark.createDataFrame(rows, "id bigint, t string, x double, u string")
    for sep in (",", ";"):
        path = scratch_path(spark, "csv-test")
        files.write_csv(df, path, sep, True)
        back = {r.id: r for r in files.read_export_csv(spark, path, df.schema, sep, True).collect()}
        assert back[1].t == " lead" and back[1].x == 1.0000000000000002
        assert back[2].t == "trail " and math.isnan(back[2].x) and back[2].u == 'quote "x"'
        assert back[3].t == "zero​width" and back[3].x == float("inf") and back[3].u is None
        assert back[4].t is None and back[4].x == float("-inf") and back[4].u == "y" * 500
        assert back[5].t is None


def test_headerless_csv_uses_schema_order(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], "id bigint, t string, x double")
    path = scratch_path(spark, "csv-noheader")
    files.write_csv(df, path, ";", False)
    assert files.read_export_csv(spark, path, df.schema, ";", False).collect() == df.collect()


def test_clean_table_round_trips_through_csv_and_parquet(spark, small_dir):
    from flowlane.plans import preparation, storage

    want = sorted(preparation.clean_flows(spark, small_dir).collect())
    via_csv = storage.write_flow_csv(spark, small_dir, delimiter=";")
    via_parquet = storage.write_flow_parquet(spark, small_dir)
    assert via_csv.columns == via_parquet.columns == preparation.clean_flows(spark, small_dir).columns
    assert sorted(via_csv.collect()) == want
    assert sorted(via_parquet.collect()) == want
    assert dict(via_parquet.dtypes)["Label"] == "tinyint"

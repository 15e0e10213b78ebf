"""Object-store settings and zone layout."""

import pytest

from flowlane.sources.object_store import Zones, builder_settings, s3a_settings


def test_s3a_settings_for_a_custom_endpoint():
    # made-up endpoint and key pair for the test
    conf = s3a_settings("objects.example.test", "AKIDEXAMPLE", "not-a-real-secret")
    assert conf["fs.s3a.endpoint"] == "objects.example.test"
    assert conf["fs.s3a.path.style.access"] == "true"
    assert conf["fs.s3a.access.key"] == "AKIDEXAMPLE"
    assert builder_settings("objects.example.test")["spark.hadoop.fs.s3a.endpoint"] == "objects.example.test"
    assert "fs.s3a.access.key" not in s3a_settings("objects.example.test")


def test_half_a_key_pair_is_rejected():
    with pytest.raises(ValueError):
        s3a_settings("objects.example.test", access_key="AKIDEXAMPLE")


def test_zone_layout():
    z = Zones.under("s3a://bucket/flows/")
    assert z.raw == "s3a://bucket/flows/raw" and z.split == "s3a://bucket/flows/processed/split"
    assert z.converted("bot") == "s3a://bucket/flows/raw/parquet/bot.parquet"
    assert z.sample("bot") == "s3a://bucket/flows/raw/samples/bot_sample.csv"


def test_scale_settings_grow_with_input():
    from flowlane.session import scale_conf

    small = scale_conf(10 << 20)
    big = scale_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)

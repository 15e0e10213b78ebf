"""The command-line entry lists DataFrame jobs and runs one."""

from flowlane.__main__ import main


def test_runs_a_job_to_parquet(spark, small_dir):
    from flowlane.session import scratch_path

    out = scratch_path(spark, "cli")
    main(["count_rows", small_dir, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert {r.stage for r in rows} == {"raw", "clean"}

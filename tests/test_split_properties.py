"""Property: for any class sizes and fractions, split counts follow the cut points exactly."""

from decimal import Decimal
from math import floor

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowlane.operators import splitting


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sizes=st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=4),
    train=st.sampled_from([0.6, 0.7, 0.5, 0.8, 0.33]),
    val=st.sampled_from([0.15, 0.1, 0.2, 0.0]),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_split_counts_are_exact(spark, sizes, train, val, seed):
    rows, fid = [], 0
    for i, n in enumerate(sizes):
        for _ in range(n):
            fid += 1
            rows.append((fid, f"d{i}", fid % 2))
    df = spark.createDataFrame(rows, "flow_id bigint, dataset string, Label int")
    out = splitting.assign_splits(df, train=train, val=val, seed=seed, bucket_bits=3)
    got = {(r.dataset, r.Label, r.split): r["count"] for r in out.groupBy("dataset", "Label", "split").count().collect()}
    t, v = Decimal(str(train)), Decimal(str(val))
    for i, n in enumerate(sizes):
        for lab in (0, 1):
            k = sum(1 for r in rows if r[1] == f"d{i}" and r[2] == lab)
            if not k:
                continue
            tr, va = floor(k * t), floor(k * (t + v))
            assert got.get((f"d{i}", lab, "train"), 0) == tr
            assert got.get((f"d{i}", lab, "val"), 0) == va - tr
            assert got.get((f"d{i}", lab, "test"), 0) == k - va
    assert out.count() == len(rows)

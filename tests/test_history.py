"""Training-history clean-up and early-stopping replay."""

import datetime as dt

from flowlane.operators import history as H

T0 = dt.datetime(2026, 2, 2)


def _logs(spark, rows):
    return spark.createDataFrame(
        [(run, ep, 0.5, 0.9, 0.5, 0.9, f1, 0.8, 0.8, T0 + dt.timedelta(minutes=m)) for run, ep, f1, m in rows],
        "run_id bigint, epoch int, loss double, accuracy double, val_loss double, val_accuracy double, "
        "val_f1 double, val_precision double, val_recall double, logged_at timestamp",
    )


def test_patience_example(spark):
    logs = _logs(spark, [(1, e, f, e) for e, f in enumerate([0.5, 0.7, 0.7, 0.6, 0.9], start=1)])
    pat = spark.createDataFrame([(1, 2)], "run_id bigint, early_stop_patience int")
    r = H.early_stopping(H.training_history(logs), pat).first()
    assert (r.stop_epoch, r.best_epoch, r.best_val_f1) == (4, 2, 0.7)


def test_nulls_change_nothing_and_all_null_runs(spark):
    logs = _logs(spark, [(1, 1, 0.5, 1), (1, 2, None, 2), (1, 3, 0.4, 3), (1, 4, None, 4), (1, 5, 0.3, 5),
                         (2, 1, None, 1), (2, 2, None, 2)])
    pat = spark.createDataFrame([(1, 2), (2, 2)], "run_id bigint, early_stop_patience int")
    got = {r.run_id: r for r in H.early_stopping(H.training_history(logs), pat).collect()}
    assert (got[1].stop_epoch, got[1].best_epoch) == (5, 1)
    assert (got[2].stop_epoch, got[2].best_epoch, got[2].best_val_f1) == (2, None, None)


def test_latest_log_line_wins_and_copies_collapse(spark):
    logs = _logs(spark, [(1, 1, 0.5, 1), (1, 1, 0.5, 1), (1, 2, 0.6, 2), (1, 2, 0.9, 50)])
    hist = {r.epoch: r.val_f1 for r in H.training_history(logs).collect()}
    assert hist == {1: 0.5, 2: 0.9}

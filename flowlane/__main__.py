"""Run one job from the command line (``python -m flowlane`` or ``spark-submit``).

    python -m flowlane clean_and_audit_datasets /data/flows
    python -m flowlane split_audit /data/flows --output /data/reports/split_audit
    python -m flowlane train_and_evaluate /data/flows --arg dataset=cicids

The job's result is written as Parquet to ``--output`` when given, else
shown.  Extra keyword arguments are passed as ``--arg name=value``.
"""

from __future__ import annotations

import argparse
import inspect

from flowlane.plans import evaluation, history, jobs, modeling, preparation, storage, streams, training

MODULES = [preparation, modeling, evaluation, history, storage, jobs, streams, training]


def available_jobs() -> dict:
    """Public functions of the plan modules that take (spark, data_dir, ...) and return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="flowlane", description="Run a flowlane job on a folder of flow tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--arg", action="append", default=[], help="extra keyword argument name=value")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    from flowlane.session import build_session

    spark = build_session(args.master, app_name=f"flowlane-{args.job}")
    kwargs = dict(a.split("=", 1) for a in args.arg)
    result = registry[args.job](spark, args.data_dir, **{k: _value(v) for k, v in kwargs.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

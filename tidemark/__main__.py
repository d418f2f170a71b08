"""Run one job by name: ``python -m tidemark JOB ROOT [--out PATH] [--show N]``.

JOB is any job function of ``tidemark.plans.*`` or ``tidemark.streaming``
(for example ``backtest_report`` or ``candle_stream_ingest``); ROOT is the
folder holding the stored tables.  The result is written as Parquet to
``--out`` or shown on the console.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ("warehouse", "candles", "indicators", "rules", "signals", "backtest", "performance", "patterns",
                "news", "research")


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tidemark.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    streaming = importlib.import_module("tidemark.streaming")
    fn = getattr(streaming, name, None)
    if callable(fn):
        return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from tidemark.session import build_session

    spark = build_session(args.master, f"tidemark-{args.job}")
    result = find_job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

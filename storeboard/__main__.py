"""Run one job from the command line and store its result.

    python -m storeboard dashboard_feed --data /data/shop --as-of 2026-06-20 --out /data/out/feed
    spark-submit -m storeboard ...   (or spark-submit storeboard/__main__.py ...)

The result is written as Parquet to ``--out`` (replacing it), or shown when
``--out`` is omitted.  Session settings come from ``spark-submit --conf``.
"""

from __future__ import annotations

import argparse
import inspect

from storeboard import jobs
from storeboard.session import AS_OF_CONF, build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storeboard", description="Run one storeboard job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--data", required=True, help="folder holding the shop tables")
    parser.add_argument("--as-of", help="reporting date, yyyy-MM-dd (default: today, UTC)")
    parser.add_argument("--out", help="folder for the result (Parquet); omitted: show it")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session_from_submit()
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    result = getattr(jobs, args.job)(spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


def build_session_from_submit():
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName("storeboard").config("spark.ui.enabled", "false").getOrCreate()
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


if __name__ == "__main__":
    main()

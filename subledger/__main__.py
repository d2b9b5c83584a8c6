"""Run one job from the command line.

    python -m subledger renewal_report --source /data/extracts \\
        --as-of 2025-12-31 --output /data/out/renewal_report

    python -m subledger build_all_marts --source /data/extracts --as-of 2025-12-31

On a cluster, submit a two-line script that calls
``subledger.__main__.main()`` with ``spark-submit``; the session it finds
carries the cluster's settings.

Without ``--output`` the result is printed (up to ``--show`` rows); with it
the result is written as Parquet, replacing what was there.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from pyspark.sql import SparkSession

from subledger.plans import event_log, marts, modeling, queries
from subledger.session import apply_job_settings

JOB_MODULES = (queries, marts, modeling, event_log)


def jobs() -> dict:
    """Every job of (spark, source_dir, ...) by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "source_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and print or write its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="subledger", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--source", required=True, help="folder of the source extracts")
    parser.add_argument("--as-of", default=str(date.today()),
                        help="evaluation date, YYYY-MM-DD (default: today)")
    parser.add_argument("--coupon", dest="coupon_id", help="coupon that a promotion job analyses")
    parser.add_argument("--promo-price", help="its yearly price in dollars")
    parser.add_argument("--exception-users", dest="override_user_ids", type=int, nargs="*",
                        help="users whose first annual term counts at any price")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=50, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"subledger-{args.job}").getOrCreate()
    apply_job_settings(spark)
    fn = available[args.job]
    known = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in vars(args).items() if k in known and v is not None}
    result = fn(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

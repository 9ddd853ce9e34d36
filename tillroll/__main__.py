"""Run one job from the command line.

    python -m tillroll monthly_revenue_trend /data/retail --show 20
    python -m tillroll nightly_refresh /data/retail --target /warehouse/retail
    python -m tillroll top_customers /data/retail --output /reports/top_customers

Reports are shown (``--show``) or written as Parquet (``--output``); jobs that store tables
take ``--target``. Spark settings come from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tillroll.plans import audits, cleaning, dashboard, refresh, reports, streams, views
from tillroll.session import build_session


def jobs() -> dict[str, Callable]:
    """Every job of the plans modules by name."""
    found = {}
    for module in (views, dashboard, audits, reports, cleaning, refresh, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not name.startswith("_")
            if public and fn.__module__ == module.__name__ and params[:2] == ["spark", "source_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run a retail job or report.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder with order_lines, products, customers, stores and exchange_rates")
    parser.add_argument("--target", help="folder for stored tables (jobs that store data)")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)

    spark = build_session(f"tillroll-{args.job}")
    fn = available[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.target:
        for key in ("target_dir", "work_dir"):
            if key in params:
                kwargs[key] = args.target
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m tillroll list
    python -m tillroll run top_products_by_category /data/retail --show 20
    python -m tillroll run month_over_month /data/retail --output /data/out/mom
    python -m tillroll fetch /data/retail https://api.example.invalid/ --output /data/out/products

``--output`` writes the result as Parquet (a new folder); ``--show`` prints
rows. Settings such as the master URL come from ``spark-submit`` or the
environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs
from tillroll.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = inspect.signature(fn).parameters
        complete = all(p.default is not p.empty for p in list(params.values())[2:])
        if list(params)[:2] == ["spark", "folder"] and complete:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run a tillroll job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder", help="folder holding one Parquet table per name")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--master", default=None, help="master URL when not set by spark-submit")
    fetch = sub.add_parser("fetch", help="fetch the product pages anew and write the staged products")
    fetch.add_argument("folder", help="folder of tables; its api_responses names the pages")
    fetch.add_argument("base_url", help="address that the pages' paths are added to")
    fetch.add_argument("--output", required=True, help="write the products as Parquet to this new folder")
    fetch.add_argument("--master", default=None, help="master URL when not set by spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "fetch":
        jobs.ingest_products_live(spark, args.folder, args.base_url).write.parquet(args.output)
        return 0
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())

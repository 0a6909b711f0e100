"""Run one job from the command line and write its result.

    python -m loanlens --list
    python -m loanlens JOB DATA_DIR OUTPUT [--format parquet|csv] [--master URL]

DATA_DIR holds one Parquet dataset per input table. The result is written to
OUTPUT, which must not exist yet. Jobs that publish tables of their own
(warehouse, exports, streaming ingestion) also write under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loanlens import jobs
from loanlens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loanlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master URL; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in job_names():
        parser.print_usage(sys.stderr)
        return 2
    spark = build_session(master=args.master, app_name=f"loanlens {args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

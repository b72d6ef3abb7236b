"""Run one job from the command line.

    python -m mailmetrics <job> <data_dir> [--show N] [--out PATH] [--master local[8]]

``<job>`` is any function of :mod:`mailmetrics.jobs`; ``--out`` writes the result as
Parquet to a new folder, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from mailmetrics import jobs
from mailmetrics.session import build_session
from mailmetrics.sources.files import write_once


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mailmetrics")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(f"mailmetrics-{args.job}", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        write_once(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

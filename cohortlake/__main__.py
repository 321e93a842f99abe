"""Run one job by name: ``python -m cohortlake <job> <source_dir> [--show N] [--output PATH]``.

Jobs are the functions of ``cohortlake.jobs`` and ``cohortlake.steps``.  The result
is shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from . import jobs, steps
from .session import get_session


def _job(name: str):
    for module in (jobs, steps):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlake")
    parser.add_argument("job")
    parser.add_argument("source_dir", help="folder holding one Parquet folder per raw table")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)
    spark = get_session(f"cohortlake-{args.job}")
    result = _job(args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

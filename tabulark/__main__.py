"""Run a job by name: ``python -m tabulark <job> <folder> [--output PATH]``.

Jobs are the public functions of ``tabulark.plans.<area>.jobs`` that take
(spark, folder). Without ``--output`` the first rows are shown; with it the
result is written as Parquet. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tabulark.session import build_session

AREAS = ["profiling", "ingest", "modeling", "prediction_log"]


def available_jobs() -> dict[str, object]:
    jobs = {}
    for area in AREAS:
        module = importlib.import_module(f"tabulark.plans.{area}.jobs")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and \
                    str(sig.return_annotation) == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabulark", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

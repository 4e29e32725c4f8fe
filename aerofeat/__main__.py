"""Run one job over a folder of input tables from the command line.

    python -m aerofeat <job> <data_dir> [--year Y | --airport CODE] [--show N] [--output PATH] [--cores N]

``--output`` writes the result as Parquet to a new folder (it must not exist);
otherwise the first rows are shown.  ``python -m aerofeat --list`` lists the jobs.
On a cluster, submit the same module with ``spark-submit``; the session then
comes from the submit settings instead of a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from aerofeat.plans import build_jobs, fleet_jobs, model, scoring_jobs, store_jobs

JOB_MODULES = (build_jobs, store_jobs, scoring_jobs, fleet_jobs, model)


def jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aerofeat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--year", type=int, help="only this year, for jobs that can be run for one")
    parser.add_argument("--airport", help="only this airport, for jobs that can be run for one")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    chosen = {name: value for name in ("year", "airport") if (value := getattr(args, name)) is not None}
    if unknown := chosen.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} cannot be run for one {' or '.join(sorted(unknown))}")
    active = SparkSession.getActiveSession()
    if active is None:
        from aerofeat.session import local_session

        active = local_session(cores=args.cores)
    result = available[args.job](active, args.data_dir, **chosen)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

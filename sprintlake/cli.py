"""Run one job from the command line.

    spark-submit sprintlake/cli.py JOB SOURCE_DIR [--out PATH] [--format parquet|csv|show]
    python -m sprintlake.cli --list

JOB is the name of a job function in ``sprintlake.plans`` or
``sprintlake.streaming`` (for example ``status_counts_per_project`` or
``load_warehouse``). The result is written to ``--out`` (Parquet by default)
or shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

JOB_PACKAGES = ("sprintlake.plans", "sprintlake.streaming")


def jobs() -> dict:
    """Every public function of ``(spark, source_dir)`` (other parameters defaulted) in the job packages."""
    found = {}
    for package in JOB_PACKAGES:
        pkg = importlib.import_module(package)
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{package}.{info.name}")
            for name, fn in inspect.getmembers(mod, inspect.isfunction):
                params = list(inspect.signature(fn).parameters.values())
                runnable = ([p.name for p in params[:2]] == ["spark", "source_dir"]
                            and all(p.default is not inspect.Parameter.empty for p in params[2:]))
                if fn.__module__ == mod.__name__ and not name.startswith("_") and runnable:
                    found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    from sprintlake.session import build_session

    spark = build_session(f"sprintlake-{args.job}")
    result = available[args.job](spark, args.source_dir)
    if args.format == "show" or not args.out:
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", True).csv(args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()

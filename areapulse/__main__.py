"""Command line: run one job and write its result.

    python -m areapulse JOB SOURCE_DIR OUTPUT [--set NAME=VALUE] [--source NAME=PATH] [--format parquet|csv] [--checkpoint-dir DIR]

JOB is a job name such as ``employment_volatility`` or ``index_full_run``;
``python -m areapulse --list`` prints them.  The result is written to OUTPUT
(overwritten).  ``--set`` passes a parameter of the job, such as
``home_area=Boston`` or ``start=2020-05-01``; ``--source`` reads one source
from a path of its own, such as ``block_flows=/data/flows.csv.gz``.  The Spark session comes from the usual ``spark-submit`` /
``spark-defaults.conf`` settings; ``--checkpoint-dir`` sets
``spark.checkpoint.dir`` when the cluster does not name one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from areapulse.plans import areas, flows, index, runs, series, travel
from areapulse.streaming import aggregates

MODULES = [areas, series, flows, index, travel, runs, aggregates]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "source_dir"):
                    found[name] = fn
    return found


def parameters(job, given: list[str]) -> dict:
    """NAME=VALUE texts as arguments of ``job``, in the types that it declares."""
    declared, out = dict(list(inspect.signature(job).parameters.items())[2:]), {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in declared:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it has {sorted(declared)}")
        kind = str(declared[name].annotation)
        out[name] = dt.date.fromisoformat(value) if "date" in kind else int(value) if "int" in kind else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m areapulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--source", action="append", default=[], metavar="NAME=PATH")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.source_dir and args.output) or args.job not in available:
        parser.print_help()
        return 2

    given = parameters(available[args.job], args.set)

    from pyspark.sql import SparkSession

    from areapulse.sources.tables import write_delimited

    builder = SparkSession.builder.appName(f"areapulse {args.job}")
    spark = builder.getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getConf().get("spark.checkpoint.dir"):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    for name, _, path in (x.partition("=") for x in args.source):
        spark.conf.set(f"areapulse.source.{name}", path)
    result = available[args.job](spark, args.source_dir, **given)
    if args.format == "csv":
        write_delimited(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

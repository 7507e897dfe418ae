"""Run one job from the command line and write its result as Parquet.

    python -m towerline JOB DATA_FOLDER OUTPUT [--master local[8]]
    python -m towerline load_delivery DUMPS TABLES
    python -m towerline extract_usage DATA_FOLDER TARGET --manifest FILE
    python -m towerline --list

JOB is any job taking ``(spark, data_folder)`` in ``towerline.plans``, for
example ``mobility_tags``.

``load_delivery`` loads the dumps in DUMPS, which has a folder for each feed (``usage``,
``pings``, ...), into the tables under TABLES, each file once.  ``extract_usage`` replaces the
partitions that FILE lists, one ``datelabel=yyyyMMdd/loadstamp=NN`` a line, in TARGET.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from towerline.plans import feeds, graph, mobility, prediction, streams, tagging, usage
from towerline.session import build_session
from towerline.sources.manifest import read_manifest_text
from towerline.sources.tables import Tables

_MODULES = (tagging, usage, mobility, graph, streams, prediction)


def jobs() -> dict:
    """Public plan functions taking (spark, base_dir), any further parameters optional."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "base_dir"] and rest_optional:
                found[name] = fn
    return found


def load_delivery(spark: SparkSession, dumps: str, tables: str) -> None:
    """Load a folder of feed folders and print how many records of each file loaded."""
    loaded = feeds.load_delivery(spark, feeds.feed_folders(spark, dumps), tables)
    loaded.select("feed", "file_name", "records", "loaded", "rejected").show(loaded.count(), truncate=False)


def extract_usage(spark: SparkSession, data_folder: str, target: str, manifest: str) -> None:
    """Extract the cohort's usage of the partitions that the file ``manifest`` lists."""
    t = Tables(spark, data_folder)
    usage.extract_usage(spark, t.userflow, t.cohort, read_manifest_text(spark, manifest), target)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m towerline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--manifest", help="file that lists the partitions of extract_usage")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted([*registry, "extract_usage", "load_delivery"])))
        return 0
    known = args.job in registry or args.job == "load_delivery" or (args.job == "extract_usage" and args.manifest)
    if not (known and args.data_folder and args.output):
        parser.print_usage()
        return 2
    spark = build_session(args.master)
    if args.job == "load_delivery":
        load_delivery(spark, args.data_folder, args.output)
    elif args.job == "extract_usage":
        extract_usage(spark, args.data_folder, args.output, args.manifest)
    else:
        registry[args.job](spark, args.data_folder).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

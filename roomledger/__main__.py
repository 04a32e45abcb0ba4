"""Run one job from the command line.

    spark-submit --py-files roomledger.zip --conf spark.checkpoint.dir=hdfs:///shared/rl \\
        roomledger/__main__.py guest_bill /data/hotel --output /data/out/guest_bill

    python -m roomledger --list

The session comes from ``spark-submit`` (or a local one for a plain
``python -m`` run).  Without ``--output`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from roomledger import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="roomledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(registry))
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--key-file", help="file with the 32-byte encryption key, raw")
    parser.add_argument("--key-env", help="environment variable with the key in hexadecimal")
    parser.add_argument("--new-key-file", help="file with the key to change to, raw")
    parser.add_argument("--new-key-env", help="environment variable with the key to change to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    options = {}
    for name in {"key", "new_key"} & {*inspect.signature(registry[args.job]).parameters}:
        path, variable = getattr(args, f"{name}_file"), getattr(args, f"{name}_env")
        if not (path or variable):
            option = name.replace("_", "-")
            parser.error(f"this job needs a key: pass --{option}-file or --{option}-env")
        if path:
            with open(path, "rb") as file:
                options[name] = file.read()
        else:
            options[name] = bytes.fromhex(os.environ[variable])
    spark = SparkSession.builder.appName(f"roomledger-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()

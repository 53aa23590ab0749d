"""Run one job from the command line.

    python -m tessera <module>.<job> <data_dir> [--out PATH] [--format parquet] [--show N]

``<module>`` is one of text, people, keyvalue, employees, users, messages, streams;
``<data_dir>`` is the folder holding the tables. The result is written to ``--out``
(which must not exist) or a number of rows is shown.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.runtime import build_session

MODULES = ("text", "people", "keyvalue", "employees", "users", "messages", "streams")


def resolve(name: str):
    module_name, _, job_name = name.partition(".")
    if module_name not in MODULES or not job_name or job_name.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use <module>.<job> with module in {MODULES}")
    module = importlib.import_module(f"tessera.plans.{module_name}")
    job = getattr(module, job_name, None)
    if not callable(job):
        raise SystemExit(f"no job {job_name!r} in tessera.plans.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

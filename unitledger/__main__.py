"""Run one job over a folder of ledger tables and write its result as Parquet.

    python -m unitledger weekly_summary /data/ledger /reports/weekly --param w=Y2026W24
    python -m unitledger closing_overview /data/ledger /reports/closing

Parameters are passed as ``--param name=value``; dates use YYYY-MM-DD.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from . import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def parse_value(text: str):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        pass
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="unitledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where the result is written as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"unitledger-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, **{k: parse_value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()

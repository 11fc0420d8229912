"""Run any batch job over an input folder and write its result as a table.

    python -m podium.plans.run player_versions --input /data/scores --output /data/versions
    python -m podium.plans.run topic_records --input /data/scores --output /data/records \\
        --format parquet --partitions 64

Jobs are the functions of `podium.plans.jobs` taking (spark, folder).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from podium.plans import jobs


def available() -> list[str]:
    """Public job names: functions of `jobs` whose first two parameters are spark, folder."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: Sequence[str] | None = None) -> None:
    from podium.session import build_session

    parser = argparse.ArgumentParser(description="Run a batch job and write its result.")
    parser.add_argument("job", choices=available())
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="folder for the result table")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--partitions", type=int, help="repartition the result before writing")
    args = parser.parse_args(argv)
    spark = build_session(f"podium-{args.job}")
    result = getattr(jobs, args.job)(spark, args.input)
    if args.partitions:
        result = result.repartition(args.partitions)
    result.write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()

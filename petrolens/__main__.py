"""Command line: run one job over a source folder.

    python -m petrolens JOB SOURCE_DIR [--out PATH] [--show N] [--master URL]

``--out`` writes the job's result as Parquet to a new folder; otherwise the
first ``--show`` rows are printed.  ``python -m petrolens --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import sys

from petrolens.plans import (
    country_names,
    country_reports,
    energy_drivers,
    energy_estimates,
    energy_reports,
    ingest,
    market_reports,
    price_history,
    price_index,
    price_models,
    price_regimes,
    price_reports,
    price_summaries,
    publishing,
    quality_reports,
    standard_reports,
)
from petrolens.session import build_session
from petrolens.streaming import price_stream, silent_series


def jobs() -> dict:
    """Every job that takes (spark, source_dir), by name."""
    out = {}
    for module in (price_reports, price_history, price_summaries, price_regimes, price_index, energy_reports, energy_estimates,
                   energy_drivers, market_reports, country_reports, country_names, quality_reports, price_models,
                   standard_reports, publishing, ingest, price_stream, silent_series):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is None:
                    continue
                required = code.co_argcount - len(fn.__defaults__ or ())
                if list(code.co_varnames[:2]) == ["spark", "source_dir"] and required == 2:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m petrolens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    spark = build_session(f"petrolens-{args.job}", args.master)
    result = available[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

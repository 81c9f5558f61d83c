"""Lasting level shifts of price series.

Changes from day to day hide a move to a new level among the noise.  Here the
priced days of a series are divided into regimes, runs of days around one
level, such that spread within regimes plus a price for each regime is least.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.operators.dedup import keep_first
from petrolens.plans.cleaning import parse_price_records
from petrolens.sources.tables import PRICE_RECORDS, read_table

PENALTY = 0.05
# Costs closer than this are equal; rounding must not decide between two divisions.
_EQUAL_COST = 1e-9

REGIMES = ("series string, units string, regime_no long, start_date date, end_date date, "
           "n_days long, price double, change double")


def cheapest_division(values: np.ndarray, penalty: float) -> list[int]:
    """Where the runs of the cheapest division of ``values`` start, and ``len(values)``.

    A run costs the sum of squared distances from its mean, plus ``penalty``.  Of
    equally cheap divisions one with the fewest runs is taken.

    The cheapest division of the first ``t`` values extends that of the first ``s``
    by one run, so each ``t`` looks at the earlier ``s``.  An ``s`` from which the run
    up to ``t`` alone costs more than all of ``t``'s division can never win again and is
    left out from then on, which keeps the candidates few.  The sums at the candidates
    are held side by side, since looking them up for each ``t`` took most of the time."""
    n = len(values)
    centred = values - values.mean() if n else values
    total, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred * centred))
    before = [0] * (n + 1)
    candidates, held = np.zeros((5, n + 1)), 1
    for t, (total_t, squares_t) in enumerate(zip(total[1:].tolist(), squares[1:].tolist()), 1):
        start, total_s, squares_s, cost, runs = candidates[:, :held]
        moved = total_t - total_s
        up_to = cost + np.maximum(squares_t - squares_s - moved * moved / (t - start), 0.0)
        best = int(up_to.argmin())
        equal = up_to <= up_to[best] + _EQUAL_COST
        if np.count_nonzero(equal) > 1:
            cheapest = np.flatnonzero(equal)
            best = int(cheapest[runs[cheapest].argmin()])
        before[t] = int(start[best])
        cost_t, runs_t = float(up_to[best]) + penalty, runs[best] + 1
        kept = up_to <= cost_t + _EQUAL_COST
        n_kept = int(np.count_nonzero(kept))
        if n_kept < held:
            candidates[:, :n_kept] = candidates[:, :held][:, kept]
        candidates[:, n_kept] = t, total_t, squares_t, cost_t, runs_t
        held = n_kept + 1
    bounds = [n]
    while bounds[-1] > 0:
        bounds.append(before[bounds[-1]])
    return bounds[::-1]


def first_daily_prices(raw: DataFrame, item: Sequence[str] = ("series", "units")) -> DataFrame:
    """The first usable price, in arrival order, of every ``item`` and day of raw price records.

    Usable are finite prices above 0 of records with a date and a series."""
    key = [*item, "date"]
    parsed = parse_price_records(raw.select(*S.RECORD_ARRIVAL_ORDER, "period", "value", *item))
    usable = parsed.where("series IS NOT NULL AND date IS NOT NULL AND price_usd_per_unit > 0 AND price_usd_per_unit < double('infinity')")
    first = keep_first(usable.select(*S.RECORD_ARRIVAL_ORDER, *key, "price_usd_per_unit"), key, S.RECORD_ARRIVAL_ORDER)
    return first.select(*key, "price_usd_per_unit")


def price_regimes(daily: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The regimes of every series and units from its daily prices above 0.

    Levels are compared as logarithms, so a shift counts by its percentage.  A higher
    ``penalty`` gives fewer and longer regimes.  ``price`` is the geometric mean of a regime
    and ``change`` its relative change from the regime before.

    A series comes to one task with one row per day, however many records it had."""
    schema = pa.schema([("series", pa.string()), ("units", pa.string()), ("regime_no", pa.int64()), ("start_date", pa.date32()),
                        ("end_date", pa.date32()), ("n_days", pa.int64()), ("price", pa.float64()), ("change", pa.float64())])

    def divide(days: pa.Table) -> pa.Table:
        days = days.sort_by("date")
        logs = np.log(days.column("price_usd_per_unit").to_numpy())
        bounds = np.array(cheapest_division(logs, penalty))
        first, end = bounds[:-1], bounds[1:]
        levels = np.add.reduceat(logs, first) / (end - first)
        return pa.table([
            days.column("series").take(first), days.column("units").take(first), np.arange(1, len(bounds)),
            days.column("date").take(first), days.column("date").take(end - 1),
            end - first, np.exp(levels), [None, *np.expm1(np.diff(levels)).tolist()],
        ], schema=schema)

    return daily.groupBy("series", "units").applyInArrow(divide, REGIMES)


def price_regime_changes(spark: SparkSession, source_dir: str, penalty: float = PENALTY) -> DataFrame:
    """The level each price series held, from which day to which, and how far it moved from the last."""
    return price_regimes(first_daily_prices(read_table(spark, source_dir, PRICE_RECORDS)), penalty)

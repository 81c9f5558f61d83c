"""How good price forecasts would have been in past months.

At each of the latest month starts, every series is forecast from the records
fetched by then and compared with the prices that followed.  A forecast is the
median of a series' last few prices, which one wrong price cannot move, after each
is carried along with the level of its product since that day.  The last price
alone may be months old, and the market has moved since.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.operators.dedup import keep_first
from petrolens.plans.cleaning import parse_price_records
from petrolens.session import work_root
from petrolens.sources.tables import PRICE_RECORDS, read_table

log = logging.getLogger(__name__)

LAST_PRICES = 5
# Days over which the level of a product is taken.
SPAN_DAYS = 31


def _known(kept: DataFrame, origins: list[dt.date]) -> DataFrame:
    """A row per series and day, with the mean ``price_<k>`` and the ``product_<k>`` known at the k-th origin.

    One row serves all origins, so the history is shuffled once and not once for each of them."""
    known = [(F.col("date") < F.lit(o)) & (F.col("fetched_at") < F.lit(o).cast("timestamp_ntz")) for o in origins]
    return kept.where(F.array_contains(F.array(F.lit(False), *known), True)).groupBy("series", "date").agg(
        *[F.avg(F.when(at, F.col("price"))).alias(f"price_{k}") for k, at in enumerate(known)],
        *[F.min(F.when(at, F.col("product"))).alias(f"product_{k}") for k, at in enumerate(known)])


def _by_origin(days: DataFrame, origins: list[dt.date], added: str, value: Callable[[str], Column]) -> DataFrame:
    """A row per origin, series and day with a price known by then, and ``value`` of the price column as ``added``."""
    days = days.withColumns({f"{added}_{k}": value(f"price_{k}") for k in range(len(origins))})
    each = [F.struct(F.lit(o).alias("origin"), *[F.col(f"{c}_{k}").alias(c) for c in ("price", "product", added)])
            for k, o in enumerate(origins)]
    rows = days.select("series", "date", F.inline(F.array(*each))).where(F.col("price").isNotNull())
    return rows.withColumn("span", F.floor((F.datediff("origin", "date") - 1) / SPAN_DAYS))


def _forecasts(days: DataFrame, origins: list[dt.date]) -> DataFrame:
    """``last_price`` and ``forecast`` per origin and series from the prices known at each origin.

    A product's level in a span of days is the median distance of its series' prices from their
    own medians.  Spans are counted back from the origin."""
    series = Window.partitionBy("series")
    usual = _by_origin(days, origins, "usual", lambda price: F.median(price).over(series))
    levels = usual.groupBy("origin", "product", "span").agg(F.median(F.col("price") - F.col("usual")).alias("level"))
    now = F.max(F.when(F.col("span") == 0, F.col("level"))).over(Window.partitionBy("origin", "product"))
    moves = levels.select("origin", "product", "span", (now - F.col("level")).alias("move"))
    latest = series.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = _by_origin(days, origins, "place", lambda price: F.count(price).over(latest)).where(F.col("place") <= LAST_PRICES)
    return last.join(moves, ["origin", "product", "span"], "left").groupBy("origin", "series").agg(
        F.max_by("price", "date").alias("last_price"),
        F.median(F.col("price") + F.coalesce("move", F.lit(0.0))).alias("forecast"))


def backtest(records: DataFrame, months: int = 6, horizon_days: int = 28) -> DataFrame:
    """Forecasts from the start of each of the latest ``months`` months with prices, for every day of
    the next ``horizon_days`` on which the series has a price: ``origin``, ``series``, ``date``, the
    ``actual`` price, the ``last_price`` known at the origin and the ``forecast``.

    ``records`` are raw price records.  The first record of a key is the one the price table keeps, so
    the table as it stood at an origin holds the kept records fetched before it.  Series without a
    price known by then have no row, and infinite prices take no part."""
    work_root(records.sparkSession)
    valid = parse_price_records(records).where("date IS NOT NULL AND price_usd_per_unit IS NOT NULL")
    kept = keep_first(valid.select(*S.RECORD_ARRIVAL_ORDER, *S.PRICE_KEY, "series", F.col("price_usd_per_unit").alias("price")),
                      S.PRICE_KEY, S.RECORD_ARRIVAL_ORDER).select("series", "product", "date", "fetched_at", "price").checkpoint()
    starts = kept.select(F.trunc("date", "month").alias("origin")).distinct().orderBy(F.desc("origin")).limit(months)
    dates = [r["origin"] for r in starts.collect()] or [dt.date(1000, 1, 1)]  # before which nothing is known
    origins = F.array(*map(F.lit, dates)).cast("array<date>")
    usable = kept.where(F.col("series").isNotNull() & (F.abs("price") < float("inf")))

    ahead = F.filter(origins, lambda o: (F.col("date") >= o) & (F.datediff(F.col("date"), o) < horizon_days))
    actual = usable.withColumn("origin", F.explode(ahead)).groupBy("origin", "series", "date").agg(F.avg("price").alias("actual"))
    return actual.join(_forecasts(_known(usable, dates), dates), ["origin", "series"]).select("origin", "series", "date", "actual", "last_price", "forecast")


def mean_errors(results: DataFrame) -> DataFrame:
    """One row: the mean absolute error of ``forecast`` and of ``last_price``."""
    return results.agg(*[F.avg(F.abs(F.col("actual") - F.col(c))).alias(c) for c in ("forecast", "last_price")])


def price_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts of the last six months next to carrying the last price forward; the mean absolute
    errors of both are logged."""
    results = backtest(read_table(spark, source_dir, PRICE_RECORDS)).checkpoint()
    errors = mean_errors(results).first()
    log.info("mean absolute error: %s by forecast, %s by last price", errors["forecast"], errors["last_price"])
    return results

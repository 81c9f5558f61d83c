"""Models over the cleaned price series: anomaly scores, short-term forecasts
and clusters of series that move together.

A series' price on a day is the mean of its cleaned rows that day.  Scores
look at a fixed number of earlier days of a series, forecasts at its whole
history in one grouped aggregate.  Clustering summarises each series as a
vector of fixed size and runs Spark ML's distributed k-means on those vectors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens.plans.cleaning import petroleum_prices
from petrolens.session import work_root

RunDate = dt.date | str | None

# The price table columns the series models read.
SERIES_COLUMNS = ["series", "date", "price_usd_per_unit", "product", "duoarea"]


def series_days(prices: DataFrame) -> DataFrame:
    """One row per (series, date): mean price, with the series' product and area."""
    return (
        prices.where(F.col("series").isNotNull())
        .groupBy("series", "date")
        .agg(
            F.avg("price_usd_per_unit").alias("price"),
            F.first("product", ignorenulls=True).alias("product"),
            F.first("duoarea", ignorenulls=True).alias("duoarea"),
        )
    )


# ----------------------------------------------------------------------------
# Anomaly scores
# ----------------------------------------------------------------------------

def anomaly_scores(prices: DataFrame, baseline_days: int = 30, min_baseline: int = 5,
                   threshold: float = 4.0) -> DataFrame:
    """Score each series-day against the series' previous ``baseline_days``
    observations.

    ``z_score`` is the distance from the baseline mean in baseline standard
    deviations; ``jump`` the relative change from the previous observation.
    A day is flagged when it has at least ``min_baseline`` earlier
    observations and ``|z_score|`` exceeds ``threshold``, or when the
    baseline is flat and the price differs from it.
    """
    days = series_days(prices)
    w = Window.partitionBy("series").orderBy("date")
    base = w.rowsBetween(-baseline_days, -1)
    scored = days.select(
        "series", "date", "product", "duoarea", "price",
        F.count("price").over(base).alias("n_baseline"),
        F.avg("price").over(base).alias("baseline_mean"),
        F.stddev_samp("price").over(base).alias("baseline_std"),
        F.lag("price").over(w).alias("_prev"),
    )
    z = F.when(F.col("baseline_std") > 0,
               (F.col("price") - F.col("baseline_mean")) / F.col("baseline_std"))
    enough = F.col("n_baseline") >= min_baseline
    flat_break = (F.col("baseline_std") == 0) & (F.col("price") != F.col("baseline_mean"))
    return scored.select(
        "series", "date", "product", "duoarea", "price", "n_baseline", "baseline_mean", "baseline_std",
        z.alias("z_score"),
        F.when(F.col("_prev") != 0, (F.col("price") - F.col("_prev")) / F.abs(F.col("_prev"))).alias("jump"),
        (enough & ((F.abs(z) > threshold) | flat_break)).alias("is_anomaly"),
    )


def price_anomaly_scores(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Score each series-day against the series' previous ``baseline_days`` observations -- over
    the price records of ``source_dir``, cleaned first."""
    return anomaly_scores(petroleum_prices(spark, source_dir, run_date, SERIES_COLUMNS))


# ----------------------------------------------------------------------------
# Forecasts
# ----------------------------------------------------------------------------

def series_forecast(prices: DataFrame, horizon: int = 7, half_life_days: float = 14.0) -> DataFrame:
    """Forecast each series ``horizon`` days past its last date.

    A least-squares line through the whole history gives the forecast; an
    observation's weight halves with every ``half_life_days`` before the last
    one.  A series with fewer than three observations, or none recent enough to
    weigh beside the last, carries its last price forward.  Also returns the number of observations and the last price.
    """
    age = F.datediff("date", F.max("date").over(Window.partitionBy("series"))).cast("double")
    days = series_days(prices).withColumn("x", age).withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life_days))
    w, x, y = F.col("w"), F.col("x"), F.col("price")
    fit = days.groupBy("series").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.max("date").alias("last_date"),
        F.max_by("price", "date").alias("last_price"),
        F.first("product", ignorenulls=True).alias("product"),
        F.first("duoarea", ignorenulls=True).alias("duoarea"),
        F.sum(w).alias("sw"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"),
    )
    # Days so old that they have no weight left give no line.
    slope = F.try_divide(F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy"), F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx"))
    fit = fit.withColumn("slope", F.when(F.col("n_obs") >= 3, slope))
    ahead = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    trend = (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("sw") + F.col("slope") * F.col("horizon")
    return ahead.select(
        "series", "product", "duoarea", "last_date", "last_price", "n_obs",
        "horizon", F.date_add("last_date", F.col("horizon")).alias("forecast_date"),
        F.coalesce(trend, "last_price").alias("forecast_price"),
        F.coalesce("slope", F.lit(0.0)).alias("slope_per_day"),
    )


def price_series_forecast(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Forecast each series ``horizon`` days past its last date -- over the price records of
    ``source_dir``, cleaned first."""
    return series_forecast(petroleum_prices(spark, source_dir, run_date, SERIES_COLUMNS))


# ----------------------------------------------------------------------------
# Clusters
# ----------------------------------------------------------------------------

def series_clusters(prices: DataFrame, k: int = 8, width: int = 128, seed: int = 7) -> DataFrame:
    """Cluster all series by the shape of their daily price moves.

    A move is the relative change from the series' previous observation.  Each
    date stands for one of ``width`` positions and a sign, both drawn by a hash,
    and a series' moves are added up there.  Vectors of any length of history
    then have one size, and series that move alike on the same days have like
    vectors.  Vectors are scaled to length one, so the pattern, not the size, of
    the moves matters.  A series without moves has a vector of zeros.  Returns
    each series with its cluster and its number of moves.
    """
    work_root(prices.sparkSession)
    previous = F.lag("price").over(Window.partitionBy("series").orderBy("date"))
    moves = series_days(prices).withColumn("move", F.when(previous != 0, (F.col("price") - previous) / F.abs(previous)))
    drawn = F.xxhash64("date", F.lit(seed))
    signed = F.when(F.shiftright(drawn, 40) % 2 == 0, F.col("move")).otherwise(-F.col("move"))
    place = F.pmod(drawn, F.lit(width))
    finite = F.abs("move") < float("inf")
    positions = [f"p{i}" for i in range(width)]
    data = moves.groupBy("series").agg(
        F.count("move").alias("n_moves"),
        F.first("product", ignorenulls=True).alias("product"),
        F.first("duoarea", ignorenulls=True).alias("duoarea"),
        *[F.coalesce(F.sum(F.when(finite & (place == i), signed)), F.lit(0.0)).alias(p) for i, p in enumerate(positions)],
    ).checkpoint()
    n_series = data.count()
    if n_series == 0:
        return data.select("series", "product", "duoarea", F.lit(None).cast("int").alias("cluster"), "n_moves")
    vec = VectorAssembler(inputCols=positions, outputCol="_raw").transform(data)
    vec = Normalizer(inputCol="_raw", outputCol="features").transform(vec)
    model = KMeans(k=min(k, n_series), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("series", "product", "duoarea", F.col("cluster").cast("int"), "n_moves")


def price_series_clusters(spark: SparkSession, source_dir: str, run_date: RunDate = None) -> DataFrame:
    """Cluster series by the shape of their daily price moves -- over the price records of
    ``source_dir``, cleaned first."""
    return series_clusters(petroleum_prices(spark, source_dir, run_date, SERIES_COLUMNS))

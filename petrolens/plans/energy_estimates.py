"""Estimates for the missing figures of the energy workbook.

The cleaned energy table sets gaps to 0, which lowers every mean and minimum.
Here each gap gets an estimate learned from all known figures.  A factorisation of
the table of countries by measures and years tells what a country's figure should
be, given its other figures and those of similar countries.  How far the country's
own nearest years lie off their predictions then corrects it.
"""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens import schemas as S
from petrolens.plans.cleaning import check_energy_columns, lower_case_columns
from petrolens.plans.energy_editions import measures_of
from petrolens.session import new_run_dir, work_root
from petrolens.sources.tables import ENERGY_PANEL, read_table

log = logging.getLogger(__name__)

RANK = 8
ROUNDS = 8
SMOOTHING = 0.05
HIDDEN_SHARE = 0.1
CARRIES = (0.0, 0.25, 0.5, 0.75, 1.0)
_CELL = ["country", "year", "measure"]


def measure_cells(panel: DataFrame, min_year: int = S.MIN_ENERGY_YEAR) -> DataFrame:
    """One row per country, year and measure of the workbook, with the mean of its known values or NULL."""
    check_energy_columns(panel)
    panel = lower_case_columns(panel).where((F.col("year") >= min_year) & F.col("country").isNotNull())
    cells = F.array(*(F.struct(F.lit(m).alias("measure"), F.nanvl(F.col(f"`{m}`"), F.lit(None)).alias("value")) for m in measures_of(panel)))
    return panel.select("country", "year", F.inline(cells)).groupBy(*_CELL).agg(F.avg("value").alias("value"))


def _numbered(names: DataFrame, column: str) -> DataFrame:
    """Distinct names with whole numbers of their own, given out by each task for itself."""
    path = new_run_dir(names.sparkSession, f"{column}-numbers")
    names.distinct().withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = names.sparkSession.read.parquet(path)
    part = F.shiftright("row", 33)
    parts = stored.agg(F.max(part)).first()[0] or 0
    return stored.withColumn(column, (F.col("row").bitwiseAND((1 << 33) - 1) * (parts + 1) + part).cast("int")).drop("row")


def _nearest(known: Column, forward: bool) -> Column:
    """The nearest row of the series, before or after this one, in which ``known`` isn't NULL."""
    years = Window.partitionBy("country", "measure").orderBy("year")
    if forward:
        return F.first(known, ignorenulls=True).over(years.rowsBetween(0, Window.unboundedFollowing))
    return F.last(known, ignorenulls=True).over(years.rowsBetween(Window.unboundedPreceding, 0))


def _carried(cells: DataFrame) -> DataFrame:
    """``carry`` of each measure: how much of one year's distance from its prediction is left in the
    next known year.  Steady measures keep most of it, erratic ones little."""
    years = Window.partitionBy("country", "measure").orderBy("year")
    pairs = cells.where("off IS NOT NULL").select("measure", F.col("off.off").alias("now"), F.lag("off.off").over(years).alias("last"))
    # Absolute distances, since single wrong figures would rule squared ones.
    tried = F.array(*(F.struct(F.avg(F.abs(F.col("now") - c * F.col("last"))).alias("distance"), F.lit(c).alias("carry")) for c in CARRIES))
    kept = pairs.where("last IS NOT NULL").groupBy("measure").agg(F.array_min(tried)["carry"].alias("carry"))
    return cells.select("measure").distinct().join(kept, "measure", "left").fillna(0.0, ["carry"])


def with_estimates(cells: DataFrame) -> DataFrame:
    """``cells`` with ``estimate``, a finite number of 0 or more, for every row whose ``value`` is NULL.

    Figures are compared by their logarithms, so that small countries count as much as large ones.
    Where nothing tells the figure, the measure's typical value stands in, or 0 if it has none."""
    work_root(cells.sparkSession)
    usable = (F.col("value") >= 0) & (F.col("value") < float("inf"))
    cells = cells.withColumn("level", F.when(usable, F.log1p("value")))
    scales = cells.groupBy("measure").agg(F.coalesce(F.avg("level"), F.lit(0.0)).alias("middle"), F.stddev("level").alias("spread"))
    scales = scales.withColumn("spread", F.when(F.col("spread") > 0, F.col("spread")).otherwise(1.0))
    cells = cells.join(scales, "measure").withColumn("level", (F.col("level") - F.col("middle")) / F.col("spread"))
    cells = cells.join(_numbered(cells.select("country"), "unit"), "country")
    cells = cells.join(_numbered(cells.select("measure", "year"), "item"), ["measure", "year"]).checkpoint()

    known = cells.where("level IS NOT NULL").select("unit", "item", "level")
    predicted = F.lit(0.0)
    if known.head(1):
        als = ALS(rank=RANK, maxIter=ROUNDS, regParam=SMOOTHING, userCol="unit", itemCol="item", ratingCol="level", seed=7)
        cells = als.setPredictionCol("predicted").fit(known).transform(cells)
        predicted = F.nanvl(F.col("predicted").cast("double"), F.lit(0.0))
    cells = cells.withColumn("predicted", predicted)

    off = F.when(F.col("level").isNotNull(), F.struct("year", (F.col("level") - F.col("predicted")).alias("off")))
    cells = cells.withColumn("off", off)
    cells = cells.join(_carried(cells), "measure").withColumns({"before": _nearest(F.col("off"), False), "after": _nearest(F.col("off"), True)})
    place = (F.col("year") - F.col("before.year")) / F.nullif(F.col("after.year") - F.col("before.year"), F.lit(0))
    between = F.col("before.off") + place * (F.col("after.off") - F.col("before.off"))
    off = F.col("carry") * F.coalesce(between, "before.off", "after.off", F.lit(0.0))
    # No estimate may lie far outside what is known, however few figures a country has.
    level = F.greatest(F.lit(-6.0), F.least(F.lit(6.0), F.col("predicted") + off))
    estimate = F.greatest(F.expm1(level * F.col("spread") + F.col("middle")), F.lit(0.0))
    return cells.select(*_CELL, "value", F.when(F.col("value").isNull(), estimate).alias("estimate"))


def estimate_errors(cells: DataFrame, share: float = HIDDEN_SHARE) -> DataFrame:
    """How far estimates lie from known values that were hidden from the learning.

    One row per measure: ``n_hidden`` values, the mean absolute ``error``, and for comparison that of
    answering 0 and that of answering the country's own median."""
    hide = F.pmod(F.xxhash64(*_CELL), F.lit(10_000)) < int(share * 10_000)
    truth = cells.where(F.col("value").isNotNull() & hide).withColumnRenamed("value", "truth")
    left = cells.withColumn("value", F.when(~hide, F.col("value")))
    medians = left.groupBy("country", "measure").agg(F.median("value").alias("median"))
    compared = truth.join(with_estimates(left), _CELL).join(medians, ["country", "measure"])

    def error(answer: Column) -> Column:
        return F.avg(F.abs(answer - F.col("truth")))

    return compared.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_hidden"), error(F.col("estimate")).alias("error"), error(F.lit(0.0)).alias("error_of_zero"),
        error(F.coalesce("median", F.lit(0.0))).alias("error_of_median"))


def energy_missing_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """An estimate for every country, year and measure without a known value; the errors on hidden values are logged."""
    cells = measure_cells(read_table(spark, source_dir, ENERGY_PANEL))
    for r in estimate_errors(cells).collect():
        log.info("%s: mean error %.4g on %d hidden values (answering 0: %.4g, the country's median: %.4g)",
                 r.measure, r.error, r.n_hidden, r.error_of_zero, r.error_of_median)
    return with_estimates(cells).where("value IS NULL").select(*_CELL, "estimate")

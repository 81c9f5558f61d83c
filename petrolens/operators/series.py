"""Operators over ordered series: previous value, rank, trailing windows,
gaps, forward fill and interpolation.

They expect a series that has already been aggregated to at most one row per
(series key, time) -- a day or a year -- so each window partition is bounded by
the length of the calendar, not by the number of raw rows.  Gap expansion is
done row by row with ``sequence`` + ``explode`` between a row and its
successor, so no series is ever collected into one task or the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolens.functions.arithmetic import relative_change


def _keys(cols: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in cols]


def with_previous(df: DataFrame, partition: Sequence[str], order: str, value: str,
                  prev_name: str, change_name: str | None = None) -> DataFrame:
    """Add the value of the previous present row (NULL for the first) and,
    optionally, the relative change against it."""
    w = Window.partitionBy(*_keys(partition)).orderBy(F.col(order))
    out = df.withColumn(prev_name, F.lag(value).over(w))
    if change_name:
        out = out.withColumn(change_name, relative_change(value, prev_name))
    return out


def with_series_mean(df: DataFrame, partition: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the mean of ``value`` over the partition (NULLs skipped) to every row."""
    return df.withColumn(name, F.avg(value).over(Window.partitionBy(*_keys(partition))))


def rank_descending(df: DataFrame, partition: Sequence[str], value: str, name: str,
                    scale: int | None = 9) -> DataFrame:
    """Rank 1 for the largest value; ties share a rank and leave a gap.

    Values equal after rounding to ``scale`` decimals are ties, so the order
    in which a floating-point sum was added up cannot split them.
    """
    key = F.round(F.col(value), scale) if scale is not None else F.col(value)
    w = Window.partitionBy(*_keys(partition)).orderBy(key.desc_nulls_last())
    return df.withColumn(name, F.rank().over(w))


def trailing_days_mean(df: DataFrame, partition: Sequence[str], date_col: str, value: str,
                       days: int, mean_name: str, count_name: str) -> DataFrame:
    """Mean and count of ``value`` over the rows dated within the last ``days``
    calendar days, the current one included; missing days are simply absent."""
    w = (
        Window.partitionBy(*_keys(partition))
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-(days - 1), 0)
    )
    return df.withColumn(mean_name, F.avg(value).over(w)).withColumn(
        count_name, F.count(value).over(w).cast("int")
    )


def date_gaps(df: DataFrame, partition: Sequence[str], date_col: str) -> DataFrame:
    """One row per run of missing days between consecutive present dates.

    Returns the partition columns, ``gap_start``, ``gap_end`` and
    ``missing_days``.  ``df`` must hold one row per (partition, date).
    """
    w = Window.partitionBy(*_keys(partition)).orderBy(F.col(date_col))
    nxt = F.lead(date_col).over(w)
    return (
        df.select(*partition, F.col(date_col).alias("_d"), nxt.alias("_next"))
        .where(F.datediff("_next", "_d") > 1)
        .select(
            *partition,
            F.date_add("_d", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            (F.datediff("_next", "_d") - 1).cast("int").alias("missing_days"),
        )
    )


def fill_forward_days(df: DataFrame, partition: Sequence[str], date_col: str, value: str,
                      day_name: str = "day") -> DataFrame:
    """Expand each series to every calendar day from its first to its last date.

    Each present row is repeated for itself and the absent days before the
    next present date; the repeats carry its value, ``filled = true`` and
    ``source_date`` = the present date.  ``df`` must hold one row per
    (partition, date).
    """
    w = Window.partitionBy(*_keys(partition)).orderBy(F.col(date_col))
    staged = df.select(
        *partition,
        F.col(value),
        F.col(date_col).alias("source_date"),
        F.coalesce(F.date_sub(F.lead(date_col).over(w), 1), F.col(date_col)).alias("_last"),
    )
    expanded = staged.withColumn(
        day_name, F.explode(F.sequence(F.col("source_date"), F.col("_last"), F.expr("INTERVAL 1 DAY")))
    )
    return expanded.select(
        *partition,
        day_name,
        F.col(value),
        (F.col(day_name) != F.col("source_date")).alias("filled"),
        "source_date",
    )


def interpolate_years(df: DataFrame, partition: Sequence[str], year_col: str, value: str) -> DataFrame:
    """Fill absent years between present ones by straight-line interpolation.

    Returns the partition columns, the year, the value and ``interpolated``.
    ``df`` must hold one row per (partition, year).
    """
    w = Window.partitionBy(*_keys(partition)).orderBy(F.col(year_col))
    staged = df.select(
        *partition,
        F.col(year_col).alias("_y0"),
        F.col(value).alias("_v0"),
        F.lead(year_col).over(w).alias("_y1"),
        F.lead(value).over(w).alias("_v1"),
    )
    last_year = F.coalesce(F.col("_y1") - 1, F.col("_y0"))
    expanded = staged.withColumn(year_col, F.explode(F.sequence(F.col("_y0"), last_year)))
    step = (F.col(year_col) - F.col("_y0")) / (F.col("_y1") - F.col("_y0"))
    return expanded.select(
        *partition,
        F.col(year_col),
        F.when(F.col(year_col) == F.col("_y0"), F.col("_v0"))
        .otherwise(F.col("_v0") + (F.col("_v1") - F.col("_v0")) * step)
        .alias(value),
        (F.col(year_col) != F.col("_y0")).alias("interpolated"),
    )


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position", buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order),
    numbered 1..k in ``position``.

    Two stages: a top-k inside (group, hash bucket of the row) and then among
    the at most ``buckets * k`` survivors of each group, so a group holding a
    large share of the rows is ranked by many tasks, not one.
    """
    bucket = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % buckets
    local = Window.partitionBy(*_keys(group), bucket).orderBy(*order)
    survivors = df.withColumn("_b", bucket).withColumn("_r", F.row_number().over(local)).where(
        F.col("_r") <= k).drop("_b", "_r")
    final = Window.partitionBy(*_keys(group)).orderBy(*order)
    return survivors.withColumn(position, F.row_number().over(final)).where(F.col(position) <= k)


def rank_descending_spread(df: DataFrame, partition: Sequence[str], value: str, name: str,
                           scale: int | None = 9, slices: int | None = None) -> DataFrame:
    """``rank_descending`` for groups too large for one task.

    Rows are range-partitioned on (group, value descending), so a large group
    is cut into contiguous slices and equal values never straddle a slice.
    Each slice ranks its own rows; a row's rank is then its rank in the slice
    plus the number of rows of its group in earlier slices (a small table,
    one row per slice and group).  The sliced ranks are checkpointed so the
    slice numbers stay fixed while both uses read them.
    """
    from petrolens.operators.joins import join_reference
    from petrolens.session import work_root

    work_root(df.sparkSession)
    key = F.round(F.col(value), scale) if scale is not None else F.col(value)
    groups = list(partition)
    order = [F.col(c).asc_nulls_first() for c in groups] + [F.col("_k").desc_nulls_last()]
    staged = df.withColumn("_k", key)
    ranged = (staged.repartitionByRange(slices, *order) if slices else staged.repartitionByRange(*order))
    ranged = ranged.withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("_slice", *_keys(groups))
    ranked = (
        ranged.withColumn("_local", F.rank().over(in_slice.orderBy(F.col("_k").desc_nulls_last())))
        .withColumn("_n", F.count(F.lit(1)).over(in_slice))
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy(*_keys(groups)).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy("_slice", *groups).agg(F.max("_n").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
        .alias("o")
    )
    r = ranked.alias("r")
    cond = F.col("r._slice") == F.col("o._slice")
    for c in groups:
        cond = cond & F.col(f"r.`{c}`").eqNullSafe(F.col(f"o.`{c}`"))
    joined = join_reference(r, offsets, cond, "inner")
    return joined.select(
        *[F.col(f"r.`{c}`") for c in df.columns],
        (F.col("o._before") + F.col("r._local")).cast("int").alias(name),
    )

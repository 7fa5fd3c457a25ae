"""Outbreaks: runs of months with far more cases than the season had in earlier years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.parsing import month_index
from panelcast.spec import ENTITY, PERIOD, TARGET

MIN_YEARS = 5


def _quantile(ordered: Column, p: float) -> Column:
    """Linear interpolation at position p * (n - 1) of a sorted array."""
    at = (F.size(ordered) - 1) * F.lit(p)
    low = F.get(ordered, F.floor(at).cast("int"))
    return low + (F.get(ordered, F.ceil(at).cast("int")) - low) * (at - F.floor(at))


def seasonal_limits(panel: DataFrame, min_years: int = MIN_YEARS) -> DataFrame:
    """Key, cases and ``limit``: the upper box-plot fence of the same calendar month in earlier years.

    NULL with fewer than ``min_years`` known values.  A history holds one value a year, so it stays short.
    """
    earlier = Window.partitionBy(ENTITY, F.month(PERIOD)).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    history = panel.select(ENTITY, PERIOD, TARGET, F.sort_array(F.collect_list(TARGET).over(earlier)).alias("_seen"))
    q1, q3 = (_quantile(F.col("_seen"), p) for p in (0.25, 0.75))
    return history.select(
        ENTITY, PERIOD, TARGET, F.when(F.size("_seen") >= min_years, q3 + 1.5 * (q3 - q1)).alias("limit")
    )


def outbreak_episodes(panel: DataFrame, min_years: int = MIN_YEARS) -> DataFrame:
    """One row per longest run of consecutive months above the seasonal limit in a municipality."""
    high = seasonal_limits(panel, min_years).filter(F.col(TARGET) > F.col("limit"))
    # Consecutive months have a constant difference between month and row number.
    run = month_index(F.col(PERIOD)) - F.row_number().over(Window.partitionBy(ENTITY).orderBy(PERIOD))
    peak = F.max_by(PERIOD, F.struct(F.col(TARGET), -F.unix_date(PERIOD)))
    return (
        high.withColumn("_run", run)
        .groupBy(ENTITY, "_run")
        .agg(
            F.min(PERIOD).alias("start_period"),
            F.max(PERIOD).alias("end_period"),
            F.count(F.lit(1)).cast("int").alias("n_months"),
            F.sum(TARGET).alias("total_cases"),
            F.max(TARGET).alias("peak_cases"),
            peak.alias("peak_period"),
            F.sum(F.col(TARGET) - F.col("limit")).alias("excess_cases"),
        )
        .drop("_run")
    )

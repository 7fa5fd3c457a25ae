"""Exploration jobs over the monthly panel: the six classic summaries and more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import explore, outbreaks, profiles
from panelcast.operators.cleaning import valid_lines
from panelcast.plans.cleaning import panel
from panelcast.plans.inputs import extract_lines
from panelcast.session import materialize


def zero_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero count and percent of rows per count and weather column of the panel."""
    return profiles.zero_share(panel(spark, tables_dir))


def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National case total per month."""
    return explore.period_totals(panel(spark, tables_dir))


def symptom_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symptom shares of all cases, with the remainder."""
    return explore.symptom_shares(panel(spark, tables_dir))


def climate_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation matrix of cases and weather."""
    return explore.climate_correlation(panel(spark, tables_dir))


def lagged_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation matrix of cases, weather and their lags 3 and 4."""
    return explore.lagged_correlation(panel(spark, tables_dir))


def monthly_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of monthly cases per calendar month."""
    return explore.monthly_box_stats(panel(spark, tables_dir))


def monthly_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows drawn as outliers in the monthly box plot."""
    p = panel(spark, tables_dir)
    return explore.monthly_outliers(p, explore.monthly_box_stats(p))


def seasonality_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year x month grid of total cases."""
    return explore.seasonality_grid(panel(spark, tables_dir))


def outbreak_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of months far above the same season of earlier years, per municipality."""
    return outbreaks.outbreak_episodes(panel(spark, tables_dir))


def panel_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities with missing months inside their series."""
    return explore.panel_gaps(panel(spark, tables_dir))


def approx_monthly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of monthly cases per calendar month."""
    return explore.approx_monthly_quantiles(panel(spark, tables_dir))


def approx_entities_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and approximate distinct municipalities per month (valid lines)."""
    return explore.approx_entities_per_month(valid_lines(extract_lines(spark, tables_dir), parse_weather=False))


def top_entities_by_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty municipalities with most cases."""
    return explore.top_entities_by_cases(panel(spark, tables_dir))


def entity_seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cases per municipality and calendar month with the peak month(s)."""
    return explore.entity_seasonal_profile(panel(spark, tables_dir))


def explore_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six classic exploration summaries stacked as (report, key, value) rows.

    Box statistics have the keys ``month|statistic`` and the grid ``year|mMM``; a grid cell without
    reports is null.  The panel is written once for the six aggregates.
    """
    p = materialize(panel(spark, tables_dir), "explored_panel")
    s = F.col

    def keyed(report: str, table: DataFrame, key: Column, ids: list[str]) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("name"), s(c).cast("double").alias("value")) for c in table.columns if c not in ids]
        rows = table.select(key.alias("row"), F.explode(F.array(*cells)).alias("cell"))
        return rows.select(F.lit(report).alias("report"), F.concat_ws("|", "row", "cell.name").alias("key"), s("cell.value"))

    parts = [
        explore.period_totals(p).select(
            F.lit("period_totals").alias("report"), F.date_format("period", "yyyy-MM").alias("key"),
            s("cases").cast("double").alias("value")),
        explore.symptom_shares(p).select(
            F.lit("symptom_shares").alias("report"), s("symptom").alias("key"), s("pct_of_slices").alias("value")),
        explore.climate_correlation(p).select(
            F.lit("climate_correlation").alias("report"), F.concat_ws("|", "col_a", "col_b").alias("key"),
            s("corr").alias("value")),
        explore.lagged_correlation(p).select(
            F.lit("lagged_correlation").alias("report"), F.concat_ws("|", "col_a", "col_b").alias("key"),
            s("corr").alias("value")),
        keyed("monthly_box_stats", explore.monthly_box_stats(p), F.format_string("%02d", "month"), ["month"]),
        keyed("seasonality_grid", explore.seasonality_grid(p), s("year").cast("string"), ["year"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_profile_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column null profiles at three stages - lines as read, the cleaned panel,
    and the panel with model lags - stacked with a ``stage`` column."""
    from panelcast.operators.features import lag_columns
    from panelcast.operators.profiles import null_profile
    from panelcast.sources.extracts import typed_lines

    p = panel(spark, tables_dir)
    stages = {
        "read": typed_lines(extract_lines(spark, tables_dir)),
        "cleaned": p,
        "lagged": p.withColumns(lag_columns()),
    }
    out = None
    for stage, df in stages.items():
        prof = null_profile(df).select(F.lit(stage).alias("stage"), "*")
        out = prof if out is None else out.unionByName(prof)
    return out

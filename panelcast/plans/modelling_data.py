"""Feature, ordering and split jobs over the monthly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.metrics import clipped, error_aggregates, metrics_from_sums
from panelcast.operators import features, splits
from panelcast.operators.panel import monthly_reports
from panelcast.plans.cleaning import panel
from panelcast.plans.inputs import extract_lines
from panelcast.session import materialize
from panelcast.spec import ENTITY, PERIOD, TARGET


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row lags 1, 2, 3, 4, 6, 12 of cases and weather per municipality."""
    return features.lag_features(panel(spark, tables_dir))


def trailing_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3- and 6-row means of cases and weather per municipality."""
    return features.trailing_means(panel(spark, tables_dir))


def cyclical_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month on the unit circle."""
    return features.cyclical_features(panel(spark, tables_dir))


def case_history_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases beside last month, last year and the trailing 3-row mean."""
    out = features.case_history(panel(spark, tables_dir))
    return out.select(ENTITY, PERIOD, "cases", F.col("last_month").cast("long"), F.col("last_year").cast("long"), "mean3")


def panel_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense global positions in (municipality, period) order."""
    return splits.panel_positions(panel(spark, tables_dir).select(ENTITY, PERIOD))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional 80/20 split."""
    return splits.holdout_by_position(materialize(panel(spark, tables_dir).select(ENTITY, PERIOD), "keys"))


def holdout_split_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split over distinct months."""
    return splits.holdout_by_time(panel(spark, tables_dir)).select(ENTITY, PERIOD, "split")


def expanding_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five expanding folds by row position."""
    return splits.expanding_folds(panel(spark, tables_dir), k=5)


def expanding_folds_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five expanding folds over distinct months."""
    return splits.expanding_folds_by_time(panel(spark, tables_dir), k=5)


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows with every lag and trailing mean present."""
    return features.complete_rows(panel(spark, tables_dir))


def forest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest feature table with the positional split."""
    return features.forest_features(panel(spark, tables_dir))


def boosting_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosting / comparison feature table with the positional split."""
    return features.boosting_features(panel(spark, tables_dir))


def ahead_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of past values only, split by time, with a row for next month."""
    return features.ahead_features(monthly_reports(extract_lines(spark, tables_dir)))


NAIVE_MODELS = ["last_month", "last_year", "mean3", "drift"]


def naive_forecasts(p: DataFrame) -> DataFrame:
    """Stand-in forecasts on the positional test rows: lag 1, lag 12, trailing
    3-row mean and drift (2 lag1 - lag2), each clipped at 0, in long form."""
    lags = features.lag_columns(cols=[TARGET], lags=(1, 2, 12))
    means = features.trailing_mean_columns(cols=[TARGET], windows=(3,))
    cases = materialize(p.select(ENTITY, PERIOD, TARGET), "cases")
    wide = splits.holdout_by_position(cases).withColumns({**lags, **means})
    test = wide.filter(F.col("split") == "test").na.drop(
        subset=[TARGET, "qntd_casos_lag1", "qntd_casos_lag2", "qntd_casos_lag12", "qntd_casos_rm3"]
    )
    preds = {
        "last_month": F.col("qntd_casos_lag1"),
        "last_year": F.col("qntd_casos_lag12"),
        "mean3": F.col("qntd_casos_rm3"),
        "drift": F.lit(2.0) * F.col("qntd_casos_lag1") - F.col("qntd_casos_lag2"),
    }
    cells = [F.struct(F.lit(k).alias("model"), clipped(v).alias("predicted")) for k, v in preds.items()]
    return test.select(ENTITY, PERIOD, F.col(TARGET).alias("actual"), F.explode(F.array(*cells)).alias("m")).select(
        ENTITY, PERIOD, "actual", "m.model", "m.predicted"
    )


def naive_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, MAE and R^2 of the four stand-in forecasts on the positional test rows."""
    long = naive_forecasts(panel(spark, tables_dir))
    g = long.groupBy("model").agg(*error_aggregates(F.col("actual"), F.col("predicted")))
    m = metrics_from_sums()
    return g.select("model", m["n"].cast("long").alias("n"), m["mse"].alias("mse"), m["mae"].alias("mae"), m["r2"].alias("r2"))

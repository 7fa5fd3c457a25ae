"""Scoring of stored forecasts: clipping, metrics, coverage and leaderboards.

Forecast files may repeat rows; identical rows count once (``distinct``).
Metrics are computed from plain sums (see
:func:`panelcast.functions.metrics.error_aggregates`) so every grouping combines
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.metrics import clipped, error_aggregates, is_scored, metrics_from_sums, normalised_label
from panelcast.operators.bootstrap import bootstrap_bands

FORECAST_KEY = ["run_id", "cd_municipio", "dt_notificacao"]
CLASSES = ["forest_baseline", "forest_tuned", "boosting_baseline", "boosting_tuned"]


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.select("run_id", "cd_municipio", "dt_notificacao", "actual", "predicted").distinct()


def clip_predictions(forecasts: DataFrame) -> DataFrame:
    """Distinct forecast rows with predictions floored at 0 (NULL and NaN kept)."""
    return distinct_forecasts(forecasts).withColumn("predicted", clipped(F.col("predicted")))


def scored_rows(forecasts: DataFrame) -> DataFrame:
    """Distinct rows with a usable prediction, clipped at 0."""
    return clip_predictions(forecasts).filter(is_scored(F.col("predicted")))


def metrics_by(scored: DataFrame, keys: list[str], actual: str = "actual", pred: str = "predicted") -> DataFrame:
    """n, mse, mae and r2 per group of ``keys``."""
    g = scored.groupBy(*keys).agg(*error_aggregates(F.col(actual), F.col(pred)))
    m = metrics_from_sums()
    return g.select(*keys, m["n"].cast("long").alias("n"), m["mse"].alias("mse"), m["mae"].alias("mae"),
                    m["r2"].alias("r2"), "_sy")


def regression_metrics(forecasts: DataFrame) -> DataFrame:
    """MSE, MAE and R^2 of clipped predictions per run."""
    return metrics_by(scored_rows(forecasts), ["run_id"]).drop("_sy")


def forecast_by_period(forecasts: DataFrame) -> DataFrame:
    """Mean actual and mean clipped prediction per run and date."""
    return scored_rows(forecasts).groupBy("run_id", "dt_notificacao").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.col("actual").cast("double")).alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
    )


def metrics_by_entity(forecasts: DataFrame) -> DataFrame:
    """Error of each run per municipality."""
    m = metrics_by(scored_rows(forecasts), ["run_id", "cd_municipio"])
    return m.select("run_id", "cd_municipio", "n", "mse", "mae", F.col("_sy").cast("long").alias("total_actual"))


def worst_entities(forecasts: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the k municipalities with the largest MAE (ties: lower code first).

    The ``row_number() <= k`` filter is planned as a window group limit, so each
    partition keeps only its k best rows per run before the final sort.
    """
    m = metrics_by(scored_rows(forecasts), ["run_id", "cd_municipio"])
    w = Window.partitionBy("run_id").orderBy(F.desc("mae"), F.asc("cd_municipio"))
    ranked = m.select("run_id", "cd_municipio", "mae", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= k).select("run_id", "rank", "cd_municipio", "mae")


def forecast_coverage(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: distinct and repeated rows, NULL / NaN / negative predictions, and
    (municipality, date) pairs other runs of the study predicted but this run did not."""
    raw = forecasts.groupBy("run_id").agg(F.count(F.lit(1)).alias("_raw"))
    d = distinct_forecasts(forecasts)
    p = F.col("predicted")
    per_run = d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(p.isNull()).alias("n_null"),
        F.count_if(F.isnan(p)).alias("n_nan"),
        F.count_if(~F.isnan(p) & (p < 0)).alias("n_negative"),
    )
    pairs = d.select("run_id", "cd_municipio", "dt_notificacao").distinct()
    run_pairs = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("_pairs"))
    study_pairs = (
        pairs.join(runs.select("run_id", "study_id"), on="run_id")
        .select("study_id", "cd_municipio", "dt_notificacao")
        .distinct()
        .groupBy("study_id")
        .agg(F.count(F.lit(1)).alias("_study_pairs"))
    )
    out = (
        runs.select("run_id", "study_id")
        .join(per_run, on="run_id", how="left")
        .join(raw, on="run_id", how="left")
        .join(run_pairs, on="run_id", how="left")
        .join(study_pairs, on="study_id", how="left")
    )
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "run_id",
        z("n_rows").alias("n_rows"),
        (z("_raw") - z("n_rows")).alias("n_repeated"),
        z("n_null").alias("n_null"),
        z("n_nan").alias("n_nan"),
        z("n_negative").alias("n_negative"),
        (z("_study_pairs") - z("_pairs")).alias("n_missing"),
    )


def run_metrics_with_labels(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per-run metrics joined with the study, the normalised label and start time."""
    m = regression_metrics(forecasts)
    r = runs.select("run_id", "study_id", normalised_label(F.col("model")).alias("model"), "started_at")
    return r.join(m, on="run_id", how="inner")


def model_leaderboard(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per scored run: study, normalised label, order within the study
    (all runs numbered by start time, then id) and its metrics."""
    order = Window.partitionBy("study_id").orderBy("started_at", "run_id")
    numbered = runs.select("run_id", F.row_number().over(order).cast("int").alias("run_order"))
    lb = run_metrics_with_labels(forecasts, runs).join(numbered, on="run_id")
    return lb.select("study_id", "run_id", "model", "run_order", "n", "mse", "mae", "r2")


def best_model_per_study(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per study, the scored run with the lowest MSE (ties: earlier start, lower id)."""
    lb = run_metrics_with_labels(forecasts, runs)
    w = Window.partitionBy("study_id").orderBy(F.asc("mse"), F.asc("started_at"), F.asc("run_id"))
    n = F.count(F.lit(1)).over(Window.partitionBy("study_id")).cast("long")
    ranked = lb.select("study_id", "run_id", "model", "mse", "r2", n.alias("n_runs"), F.row_number().over(w).alias("_r"))
    return ranked.filter("_r = 1").drop("_r")


def model_label_summary(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per normalised label: scored runs, mean MSE and R^2, and study wins."""
    lb = run_metrics_with_labels(forecasts, runs)
    wins = best_model_per_study(forecasts, runs).groupBy("model").agg(F.count(F.lit(1)).alias("wins"))
    g = lb.groupBy("model").agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"),
        F.avg("mse").alias("mean_mse"),
        F.avg("r2").alias("mean_r2"),
    )
    return g.join(wins, on="model", how="left").select(
        "model", "n_runs", "mean_mse", "mean_r2", F.coalesce(F.col("wins"), F.lit(0)).cast("long").alias("wins")
    )


def run_classes(runs: DataFrame) -> DataFrame:
    """The counted run of each (study, class): latest start, then highest id."""
    cls = F.concat_ws("_", F.col("family"), F.when(F.col("tuned"), F.lit("tuned")).otherwise(F.lit("baseline")))
    w = Window.partitionBy("study_id", "_class").orderBy(F.desc("started_at"), F.desc("run_id"))
    c = runs.withColumn("_class", cls).filter(F.col("_class").isin(CLASSES))
    return c.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("study_id", "run_id", "_class")


def comparison_series(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Actual beside each of the study's four model classes' clipped predictions."""
    counted = run_classes(runs)
    rows = clip_predictions(forecasts).join(counted, on="run_id")
    wide = rows.groupBy("study_id", "cd_municipio", "dt_notificacao").pivot("_class", CLASSES).agg(
        F.max("predicted")
    )
    actual = rows.groupBy("study_id", "cd_municipio", "dt_notificacao").agg(F.max("actual").alias("actual"))
    return actual.join(wide, on=["study_id", "cd_municipio", "dt_notificacao"]).select(
        "study_id", "cd_municipio", "dt_notificacao", "actual", *CLASSES
    )


def forecast_peaks(forecasts: DataFrame) -> DataFrame:
    """Per run and year: the month with most cases, the month predicted to have most, and how much of the peak was foreseen.

    Ties go to the earlier month; ``size_ratio`` is NULL where the peak month had no cases.
    """
    date = F.col("dt_notificacao")
    monthly = scored_rows(forecasts).groupBy("run_id", F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted")
    )
    by = [F.struct(F.col(c), -F.col("month")) for c in ("actual", "predicted")]
    peaks = monthly.groupBy("run_id", "year").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.max_by("month", by[0]).alias("peak_month"),
        F.max_by("month", by[1]).alias("predicted_peak_month"),
        F.max("actual").alias("peak_actual"),
        F.max_by("predicted", by[0]).alias("peak_predicted"),
    )
    return peaks.withColumn("size_ratio", F.try_divide("peak_predicted", "peak_actual"))


def forecast_band(
    forecasts: DataFrame, n_boot: int = 1000, level: float = 0.95, seed: int = 42
) -> DataFrame:
    """Percentile bootstrap band of the per-date mean actual and predicted values of each run."""
    keys = ["run_id", "dt_notificacao"]
    band = bootstrap_bands(scored_rows(forecasts), keys, FORECAST_KEY, ["actual", "predicted"], n_boot, level, seed)
    return forecast_by_period(forecasts).join(band, keys).select(
        *keys, "n", "mean_actual", "actual_low", "actual_high", "mean_predicted", "predicted_low", "predicted_high"
    )

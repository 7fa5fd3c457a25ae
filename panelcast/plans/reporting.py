"""Reconciliation, forecast-evaluation and tuning-log jobs."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import evaluation, nowcast, reconcile, trials
from panelcast.operators.cleaning import valid_lines
from panelcast.plans.inputs import extract_lines, manifest, table
from panelcast.session import materialize, new_work_dir
from panelcast.sources.sinks import write_metrics

log = logging.getLogger(__name__)


def validate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest vs received lines per file, with a status; files that do not agree raise a warning."""
    report = reconcile.validate_deliveries(extract_lines(spark, tables_dir), manifest(spark, tables_dir))
    report = materialize(report, "reconciliation")
    if problems := reconcile.delivery_problems(report):
        log.warning("deliveries that differ from the manifest: %s", problems)
    return report


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report keys delivered more than once and their distinct versions."""
    return reconcile.duplicate_keys(valid_lines(extract_lines(spark, tables_dir), parse_weather=False))


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First vs current case count of keys delivered more than once."""
    return reconcile.revision_history(valid_lines(extract_lines(spark, tables_dir), parse_weather=False))


def reporting_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of first-arrival delays in months per reported month."""
    return reconcile.reporting_delay_profile(valid_lines(extract_lines(spark, tables_dir), parse_weather=False))


def nowcast_cases(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = datetime.date(2024, 12, 31)
) -> DataFrame:
    """Expected final national totals of months that were still incomplete at the end of ``as_of``'s month."""
    return nowcast.nowcast(valid_lines(extract_lines(spark, tables_dir), parse_weather=False), as_of)


def _forecasts(spark, tables_dir):
    return table(spark, tables_dir, "forecasts")


def _runs(spark, tables_dir):
    return table(spark, tables_dir, "model_runs")


def clip_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct forecast rows with predictions floored at 0."""
    return evaluation.clip_predictions(_forecasts(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, MAE and R^2 per run."""
    return evaluation.regression_metrics(_forecasts(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-study leaderboard of runs, also written as one metrics file per study."""
    lb = evaluation.model_leaderboard(_forecasts(spark, tables_dir), _runs(spark, tables_dir))
    path = new_work_dir(spark, "leaderboard")
    write_metrics(lb, path, by="study_id")
    return lb


def comparison_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual beside the four model classes' predictions per test row."""
    return evaluation.comparison_series(_forecasts(spark, tables_dir), _runs(spark, tables_dir))


def forecast_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean actual and predicted per run and date."""
    return evaluation.forecast_by_period(_forecasts(spark, tables_dir))


def forecast_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing and size of every year's peak, as it was and as each run foresaw it."""
    return evaluation.forecast_peaks(_forecasts(spark, tables_dir))


def forecast_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% bootstrap band of the per-date means (1,000 resamples)."""
    return evaluation.forecast_band(_forecasts(spark, tables_dir))


def metrics_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error per run and municipality."""
    return evaluation.metrics_by_entity(_forecasts(spark, tables_dir))


def worst_entities_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten municipalities with the largest MAE per run."""
    return evaluation.worst_entities(_forecasts(spark, tables_dir), k=10)


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run audit of the prediction rows."""
    return evaluation.forecast_coverage(_forecasts(spark, tables_dir), _runs(spark, tables_dir))


def best_model_per_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest-MSE run per study."""
    return evaluation.best_model_per_study(_forecasts(spark, tables_dir), _runs(spark, tables_dir))


def model_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run count, mean metrics and wins per normalised model label."""
    return evaluation.model_label_summary(_forecasts(spark, tables_dir), _runs(spark, tables_dir))


def best_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning candidate of each tuned run."""
    return trials.best_candidate(table(spark, tables_dir, "tuning_trials"))


def candidate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All candidates with fold statistics and rank."""
    return trials.candidate_ranking(table(spark, tables_dir, "tuning_trials"))


def trial_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run audit of the tuning log."""
    return trials.trial_log_audit(table(spark, tables_dir, "tuning_trials"), _runs(spark, tables_dir))


def sample_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidates that each planned hyper-parameter search will fit."""
    return trials.draw_candidates(table(spark, tables_dir, "search_spaces"))

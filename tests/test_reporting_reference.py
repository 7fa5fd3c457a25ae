"""Reconciliation, evaluation and tuning-log jobs agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from panelcast.plans import reporting
from panelcast.plans import reporting_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    ("validate_deliveries", sql.VALIDATE_DELIVERIES_SQL, ["src_file"]),
    ("duplicate_keys", sql.DUPLICATE_KEYS_SQL, ["cd_municipio", "cd_unidade", "period"]),
    ("revision_history", sql.REVISION_HISTORY_SQL, ["cd_municipio", "cd_unidade", "period"]),
    ("reporting_delay_profile", sql.REPORTING_DELAY_PROFILE_SQL, ["period", "delay_months"]),
    ("clip_predictions", sql.CLIP_PREDICTIONS_SQL, ["run_id", "cd_municipio", "dt_notificacao"]),
    ("regression_metrics", sql.REGRESSION_METRICS_SQL, ["run_id"]),
    ("model_leaderboard", sql.MODEL_LEADERBOARD_SQL, ["run_id"]),
    ("comparison_series", sql.COMPARISON_SERIES_SQL, ["study_id", "cd_municipio", "dt_notificacao"]),
    ("forecast_by_period", sql.FORECAST_BY_PERIOD_SQL, ["run_id", "dt_notificacao"]),
    ("metrics_by_entity", sql.METRICS_BY_ENTITY_SQL, ["run_id", "cd_municipio"]),
    ("worst_entities_topk", sql.WORST_ENTITIES_TOPK_SQL, ["run_id", "rank"]),
    ("forecast_coverage", sql.FORECAST_COVERAGE_SQL, ["run_id"]),
    ("best_model_per_study", sql.BEST_MODEL_PER_STUDY_SQL, ["study_id"]),
    ("model_label_summary", sql.MODEL_LABEL_SUMMARY_SQL, ["model"]),
    ("forecast_peaks", sql.FORECAST_PEAKS_SQL, ["run_id", "year"]),
    ("nowcast_cases", sql.NOWCAST_CASES_SQL, ["period"]),
    ("best_candidate", sql.BEST_CANDIDATE_SQL, ["run_id"]),
    ("candidate_ranking", sql.CANDIDATE_RANKING_SQL, ["run_id", "candidate_no"]),
    ("trial_log_audit", sql.TRIAL_LOG_AUDIT_SQL, ["run_id"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, name, query, key, scale):
    tables = os.path.join(data_root(), scale)
    assert_matches(getattr(reporting, name)(spark, tables), tables, query, key)

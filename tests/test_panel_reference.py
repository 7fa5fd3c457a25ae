"""Panel-based jobs agree with their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from panelcast.plans import exploration, modelling_data
from panelcast.plans import panel_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (exploration, "zero_share", sql.ZERO_SHARE_SQL, ["column_name"]),
    (exploration, "period_totals", sql.PERIOD_TOTALS_SQL, ["period"]),
    (exploration, "symptom_shares", sql.SYMPTOM_SHARES_SQL, ["symptom"]),
    (exploration, "climate_correlation", sql.CLIMATE_CORRELATION_SQL, ["col_a", "col_b"]),
    (exploration, "lagged_correlation", sql.LAGGED_CORRELATION_SQL, ["col_a", "col_b"]),
    (exploration, "monthly_box_stats", sql.MONTHLY_BOX_STATS_SQL, ["month"]),
    (exploration, "seasonality_grid", sql.SEASONALITY_GRID_SQL, ["year"]),
    (exploration, "outbreak_episodes", sql.OUTBREAK_EPISODES_SQL, ["cd_municipio", "start_period"]),
    (exploration, "panel_gaps", sql.PANEL_GAPS_SQL, ["cd_municipio"]),
    (exploration, "top_entities_by_cases", sql.TOP_ENTITIES_BY_CASES_SQL, ["rank"]),
    (exploration, "entity_seasonal_profile", sql.ENTITY_SEASONAL_PROFILE_SQL, ["cd_municipio", "month"]),
    (modelling_data, "lag_features", sql.LAG_FEATURES_SQL, ["cd_municipio", "period"]),
    (modelling_data, "trailing_means", sql.TRAILING_MEANS_SQL, ["cd_municipio", "period"]),
    (modelling_data, "cyclical_month", sql.CYCLICAL_MONTH_SQL, ["cd_municipio", "period"]),
    (modelling_data, "case_history_comparison", sql.CASE_HISTORY_COMPARISON_SQL, ["cd_municipio", "period"]),
    (modelling_data, "panel_order", sql.PANEL_ORDER_SQL, ["cd_municipio", "period"]),
    (modelling_data, "holdout_split", sql.HOLDOUT_SPLIT_SQL, ["cd_municipio", "period"]),
    (modelling_data, "holdout_split_by_time", sql.HOLDOUT_SPLIT_BY_TIME_SQL, ["cd_municipio", "period"]),
    (modelling_data, "expanding_folds", sql.EXPANDING_FOLDS_SQL, ["fold", "cd_municipio", "period"]),
    (modelling_data, "expanding_folds_by_time", sql.EXPANDING_FOLDS_BY_TIME_SQL, ["fold", "cd_municipio", "period"]),
    (modelling_data, "complete_rows", sql.COMPLETE_ROWS_SQL, ["cd_municipio", "period"]),
    (modelling_data, "boosting_features", sql.BOOSTING_FEATURES_SQL, ["cd_municipio", "period"]),
    (modelling_data, "naive_baselines", sql.NAIVE_BASELINES_SQL, ["model"]),
]


@pytest.mark.parametrize("module,name,query,key", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, scale, module, name, query, key):
    tables = os.path.join(data_root(), scale)
    assert_matches(getattr(module, name)(spark, tables), tables, query, key)

"""Cleaning jobs agree with their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from panelcast.plans import cleaning
from panelcast.plans import cleaning_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    ("null_tokens", sql.NULL_TOKENS_SQL, ["line_no"]),
    ("zero_to_null", sql.ZERO_TO_NULL_SQL, ["line_no"]),
    ("drop_duplicates", sql.DROP_DUPLICATES_SQL, ["line_no"]),
    ("parse_dates", sql.PARSE_DATES_SQL, ["line_no"]),
    ("interpolate_file_order", sql.INTERPOLATE_FILE_ORDER_SQL, ["line_no"]),
    ("interpolate_by_entity", sql.INTERPOLATE_BY_ENTITY_SQL, ["line_no"]),
    ("forward_fill", sql.FORWARD_FILL_SQL, ["line_no"]),
    ("backward_fill", sql.BACKWARD_FILL_SQL, ["line_no"]),
    ("calendar_features", sql.CALENDAR_FEATURES_SQL, ["line_no"]),
    ("presence_flags", sql.PRESENCE_FLAGS_SQL, ["line_no"]),
    ("preview_reports", sql.PREVIEW_REPORTS_SQL, ["line_no"]),
    ("quarantine_rows", sql.QUARANTINE_ROWS_SQL, ["line_no"]),
    ("null_profile", sql.NULL_PROFILE_SQL, ["column_name"]),
    ("monthly_panel", sql.MONTHLY_PANEL_SQL, ["cd_municipio", "period"]),
    ("clean_reports", sql.CLEAN_REPORTS_SQL, ["line_no"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, scale, name, query, key):
    tables = os.path.join(data_root(), scale)
    assert_matches(getattr(cleaning, name)(spark, tables), tables, query, key)

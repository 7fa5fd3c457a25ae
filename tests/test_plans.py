"""Physical plans stay on the JVM and never order a whole table in one task."""

from __future__ import annotations

import pytest

from panelcast.operators import panel
from panelcast.plans import cleaning, exploration, modelling_data, reporting
from panelcast.plans.inputs import extract_lines

JOBS = [
    (cleaning, "interpolate_file_order"),
    (cleaning, "interpolate_by_entity"),
    (cleaning, "monthly_panel"),
    (modelling_data, "lag_features"),
    (modelling_data, "holdout_split"),
    (modelling_data, "expanding_folds"),
    (exploration, "seasonality_grid"),
    (reporting, "revision_history"),
    (reporting, "worst_entities_topk"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_udf(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_file_order_fill_windows_are_bucketed(spark, sf0001):
    plan = _plan(cleaning.interpolate_file_order(spark, sf0001))
    # Every window over the lines is partitioned by the delivery-order bucket;
    # only the per-bucket summary tables are ordered without a partition key.
    for line in plan.splitlines():
        if "Window [" in line and "_bucket" not in line and "_range" not in line:
            raise AssertionError(f"unbucketed window: {line.strip()[:200]}")


def test_tasks_follow_the_number_of_lines(spark, sf0001, monkeypatch):
    lines = extract_lines(spark, sf0001).count()
    monkeypatch.setattr(panel, "LINES_PER_TASK", lines // 20)
    assert modelling_data.lag_features(spark, sf0001).rdd.getNumPartitions() == -(-lines // (lines // 20))


def test_lines_are_dealt_out_before_any_sort(spark, sf0001):
    first_stage = _plan(modelling_data.lag_features(spark, sf0001)).rsplit("Exchange ", 1)[1]
    assert "Scan parquet" in first_stage
    assert "Sort" not in first_stage and "Aggregate" not in first_stage


def test_null_profile_stages(spark, sf0001):
    prof = exploration.null_profile_stages(spark, sf0001)
    stages = {r["stage"]: r["n"] for r in prof.groupBy("stage").count().withColumnRenamed("count", "n").collect()}
    assert stages == {"read": 20, "cleaned": 28, "lagged": 52}


def test_exploration_summary_holds_every_statistic_and_month(spark, sf0001):
    from panelcast.plans import exploration

    rows = {(r["report"], r["key"]): r["value"] for r in exploration.explore_reports(spark, sf0001).collect()}
    for box in exploration.monthly_box_stats(spark, sf0001).collect():
        for name in set(box.asDict()) - {"month"}:
            assert rows["monthly_box_stats", f"{box['month']:02d}|{name}"] == box[name]
    for year in exploration.seasonality_grid(spark, sf0001).collect():
        for name in set(year.asDict()) - {"year"}:
            assert rows["seasonality_grid", f"{year['year']}|{name}"] == year[name]

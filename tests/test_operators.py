"""Hand-derived cases for the operators, on small rows built here."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from panelcast.functions.parsing import notification_date, weather_number
from panelcast.models.search import fold_bounds, sample_candidates
from panelcast.operators import gapfill
from panelcast.operators.cleaning import exact_copies
from panelcast.operators.explore import correlation_matrix, monthly_box_stats, symptom_shares
from panelcast.operators.positions import number_rows, with_positions
from panelcast.operators.trials import best_candidate
from panelcast.plans import cleaning
from panelcast.session import checkpoint_root


def _fill(spark, rows, method, by_entity, bucket_rows):
    df = spark.createDataFrame(rows, "line_no long, ent string, v double")
    df = df.withColumn("_b", F.floor(F.col("line_no") / bucket_rows).cast("long"))
    parts = ["ent"] if by_entity else []
    pos = with_positions(df, ["line_no"], bucket="_b", partition_cols=parts, pos_col="pos")
    out = gapfill.fill_gaps(pos, ["v"], "pos", method, partition_cols=parts, bucket="_b")
    return [r["v"] for r in out.orderBy("line_no").collect()]


@pytest.mark.parametrize("bucket_rows", [1, 2, 100])
def test_fill_across_entities_and_per_entity(spark, bucket_rows):
    rows = [(0, "A", None), (1, "A", 10.0), (2, "A", None), (3, "B", None), (4, "B", 40.0), (5, "B", None)]
    assert _fill(spark, rows, gapfill.LINEAR_BOTH, False, bucket_rows) == [10, 10, 20, 30, 40, 40]
    assert _fill(spark, rows, gapfill.LINEAR_BOTH, True, bucket_rows) == [10, 10, 10, 40, 40, 40]
    assert _fill(spark, rows, gapfill.LINEAR, False, bucket_rows) == [None, 10, 20, 30, 40, 40]
    assert _fill(spark, rows, gapfill.FORWARD, True, bucket_rows) == [None, 10, 10, None, 40, 40]
    assert _fill(spark, rows, gapfill.BACKWARD, True, bucket_rows) == [10, 10, None, 40, 40, None]


def test_nothing_to_fill_from(spark):
    rows = [(0, "A", None), (1, "A", None)]
    assert _fill(spark, rows, gapfill.LINEAR_BOTH, False, 1) == [None, None]


def test_positions_are_dense_across_buckets(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    pos = with_positions(df.withColumn("b", F.floor(F.col("k") / 37)), ["k"], bucket="b", pos_col="pos")
    got = {r["k"]: r["pos"] for r in pos.collect()}
    assert got == {k: k for k in range(1000)}


def test_rows_of_a_whole_table_are_numbered_in_order(spark):
    rows = [(i % 3, i * 7 % 1000) for i in range(1000)] + [(1, None)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = [tuple(r) for r in number_rows(df, ["a", "b"], "pos", "n", "part").orderBy("pos").collect()]
    expected = sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    assert [r[:2] for r in got] == expected
    assert [r[2] for r in got] == list(range(1001)) and {r[3] for r in got} == {1001}
    assert [r[4] for r in got] == sorted(r[4] for r in got)
    assert number_rows(df.limit(0), ["a"]).count() == 0


def test_copies_are_rows_equal_in_every_column(spark):
    rows = [(4, "a", "1", 2), (3, "a", "1", 2), (2, "a1", "", 2), (1, "a", None, 2), (5, "a", None, 2), (6, None, "a", 2), (7, "a", "12", None)]
    df = spark.createDataFrame(rows, "line_no long, x string, y string, z int").withColumn("src_file", F.lit("f"))
    found = exact_copies(df, ["x", "y", "z"]).collect()
    assert {(r["line_no"], r["copies"]) for r in found} == {(3, 2), (2, 1), (1, 2), (6, 1), (7, 1)}


def test_intermediate_tables_are_deleted_and_the_result_stays(spark, sf0001):
    before = set(_work_folders(spark))
    cleaned = cleaning.clean_reports(spark, sf0001)
    left = {name.split("-")[0] for name in set(_work_folders(spark)) - before}
    assert cleaned.count() > 0 and left == {"clean_reports"}


def _work_folders(spark) -> list[str]:
    root = os.path.join(checkpoint_root(spark), "panelcast")
    return os.listdir(root) if os.path.isdir(root) else []


def test_text_parsing(spark):
    # Made-up delivered texts, including the dirty forms the offices send.
    rows = [("2020-01-05", "23,4"), ("2020-1-5", " 12.5 "), ("2020-02-30", "NULL"), ("05/01/2020", "-0"), ("", "NA"), (None, None)]
    df = spark.createDataFrame(rows, "d string, w string")
    got = df.select(notification_date(F.col("d")).alias("d"), weather_number(F.col("w")).alias("w")).collect()
    assert [str(r["d"]) if r["d"] else None for r in got] == ["2020-01-05", "2020-01-05", None, None, None, None]
    assert [r["w"] for r in got] == [None, 12.5, None, 0.0, None, None]


def test_pairwise_correlation_skips_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 5.0, 5.0), (4.0, None, 5.0)], "x double, y double, z double")
    cells = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert math.isclose(cells[("x", "y")], 0.981981, abs_tol=1e-6)
    assert cells[("x", "z")] is None and cells[("z", "z")] is None and cells[("x", "x")] == 1.0


def test_box_statistics(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 100]], "qntd_casos long").withColumn("period", F.to_date(F.lit("2020-03-01")))
    r = monthly_box_stats(df.withColumn("cd_municipio", F.lit(1))).first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (2.25, 3.5, 4.75, 1.0, 5.0, 1)


def test_overlapping_shares(spark):
    schema = "qntd_casos long, qntd_febre long, qntd_vomito long, qntd_nausea long, qntd_sangramento long"
    got = {r["symptom"]: (r["pct_of_total"], r["pct_of_slices"]) for r in symptom_shares(spark.createDataFrame([(100, 80, 30, 40, 0)], schema)).collect()}
    assert set(got) == {"fever", "vomit", "nausea"}
    assert math.isclose(got["fever"][1], 53.333333, abs_tol=1e-5)
    rem = {r["symptom"]: r["pct_of_total"] for r in symptom_shares(spark.createDataFrame([(1000, 500, 100, 100, 0)], schema)).collect()}
    assert math.isclose(rem["other"], 30.0, abs_tol=1e-9)


def test_folds_and_candidates():
    assert [b[1] for b in fold_bounds(20, 5)] == [5, 8, 11, 14, 17]
    for fold, train_end, test_end in fold_bounds(1000, 8):
        assert train_end < test_end <= 1000
    grid = {"a": [1, 2, 3], "b": ["x", "y"]}
    drawn = sample_candidates(grid, 4, seed=42)
    assert drawn == sample_candidates(grid, 4, seed=42)
    assert len({tuple(sorted(d.items())) for d in drawn}) == 4
    assert len(sample_candidates(grid, 50)) == 6


def test_tied_candidates_earliest_wins(spark):
    schema = "run_id long, candidate_no int, fold_no int, params struct<n_estimators:int>, r2 double, fit_seconds double, logged_at timestamp"
    rows = [(1, 0, 0, (10,), 0.5, 1.0, None), (1, 0, 1, (10,), 0.75, 1.0, None),
            (1, 1, 0, (20,), 0.75, 1.0, None), (1, 1, 1, (20,), 0.5, 1.0, None)]
    r = best_candidate(spark.createDataFrame(rows, schema)).first()
    assert (r["candidate_no"], r["mean_r2"]) == (0, 0.625)


def test_forecast_band_brackets_the_mean(spark, sf0001):
    from panelcast.plans import reporting

    band = reporting.forecast_band(spark, sf0001).collect()
    assert band
    inside = [
        r["actual_low"] - 1e-9 <= r["mean_actual"] <= r["actual_high"] + 1e-9
        and r["predicted_low"] - 1e-9 <= r["mean_predicted"] <= r["predicted_high"] + 1e-9
        for r in band
        if r["actual_low"] is not None
    ]
    assert sum(inside) >= 0.99 * len(inside)


def test_equal_fold_scores_tie_in_any_order(spark):
    scores = {0: (0.3, 0.2, 0.1), 1: (0.1, 0.2, 0.3)}
    rows = [(1, c, f, r2, None) for c, folds in scores.items() for f, r2 in enumerate(folds)]
    trials = spark.createDataFrame(rows, "run_id long, candidate_no int, fold_no int, r2 double, params string")
    for parts in (1, 3, 7):
        assert best_candidate(trials.repartition(parts)).first()["candidate_no"] == 0


def test_forecast_band_is_as_wide_as_the_standard_error_says(spark):
    from panelcast.operators.evaluation import forecast_band

    rows = spark.range(400).select(
        F.lit(1).cast("long").alias("run_id"), F.col("id").alias("cd_municipio"), F.to_date(F.lit("2020-01-01")).alias("dt_notificacao"),
        (F.col("id") % 2 * 20).alias("actual"), F.lit(7.0).alias("predicted"),
    )
    band = forecast_band(rows).first()
    assert (band["predicted_low"], band["predicted_high"]) == pytest.approx((7, 7))
    # Standard deviation 10 over 400 rows: a standard error of 0.5.
    assert band["actual_high"] - band["actual_low"] == pytest.approx(2 * 1.96 * 0.5, rel=0.12)
    assert forecast_band(rows.repartition(3)).first()["actual_low"] == pytest.approx(band["actual_low"])

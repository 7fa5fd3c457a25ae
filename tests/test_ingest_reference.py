"""Batch and streaming ingest agree with their reference SQL, survive reruns and restarts."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelcast.plans import ingest_jobs
from panelcast.plans import ingest_sql as sql
from panelcast.operators.cleaning import current_versions
from panelcast.operators.panel import PANEL_COLUMNS, panel_from_current
from panelcast.plans.ingest import ExtractStore, ingest_all, registry_rows
from panelcast.plans.inputs import extract_lines
from panelcast.session import new_work_dir
from panelcast.sources.extracts import EXTRACT_SCHEMA
from panelcast.spec import EXTRACT_COLUMNS
from panelcast.streaming import extract_streams
from panelcast.streaming import jobs as stream_jobs
from panelcast.streaming.extract_streams import (
    current_table,
    ingested_lines,
    read_line_stream,
    run_to_end,
    start_upsert,
)
from tests.oracle import assert_matches

KEY = ["cd_municipio", "cd_unidade", "period"]
CASES = [
    (ingest_jobs, "ingest_extracts", sql.INGEST_EXTRACTS_SQL, ["line_no"]),
    (ingest_jobs, "upsert_current_reports", sql.UPSERT_CURRENT_REPORTS_SQL, KEY),
    (stream_jobs, "stream_ingest_reports", sql.STREAM_INGEST_REPORTS_SQL, ["line_no"]),
    (stream_jobs, "stream_upsert_current", sql.STREAM_UPSERT_CURRENT_SQL, KEY),
    (stream_jobs, "stream_period_totals", sql.STREAM_PERIOD_TOTALS_SQL, ["period"]),
    (stream_jobs, "stream_file_counts", sql.STREAM_FILE_COUNTS_SQL, ["src_file"]),
]


@pytest.mark.parametrize("module,name,query,key", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, sf0001, module, name, query, key):
    assert_matches(getattr(module, name)(spark, sf0001), sf0001, query, key)


def test_interrupted_load_is_invisible_and_rerun_adds_nothing(spark, sf0001):
    lines = extract_lines(spark, sf0001)
    store = ExtractStore(spark, new_work_dir(spark, "ingest_restart"))
    # A load that wrote its lines but stopped before committing: simulate by
    # writing lines under a load id that never reaches the registry.
    orphan = lines.limit(50).withColumn("load_id", F.lit("stopped"))
    from panelcast.operators.cleaning import valid_lines

    valid_lines(orphan).write.mode("append").partitionBy("period", "load_id").parquet(store.path("valid"))
    ingest_all(store, lines, max_files=40)
    ingest_all(store, lines)
    got = store.valid()
    assert got.count() == got.select("line_no").distinct().count()
    assert_matches(got.select(*EXTRACT_COLUMNS), sf0001,
                   sql.INGEST_EXTRACTS_SQL, ["line_no"])


def test_registry_rows_meet_in_one_task_but_lines_do_not(spark, sf0001):
    dealt = extract_lines(spark, sf0001).repartition(4, "src_file")
    rows = registry_rows(dealt, "a")
    assert rows.rdd.getNumPartitions() == 1
    assert "Coalesce" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.agg(F.sum("n_lines")).first()[0] == dealt.count()


def test_single_deliveries_refresh_the_panel_and_a_stopped_run_goes_on(spark, sf0001):
    lines = extract_lines(spark, sf0001)
    store = ExtractStore(spark, new_work_dir(spark, "single_deliveries"))
    for stopped_after in ("panel", "load", "merge", "panel"):
        store.merge_current()
        store.refresh_panel()
        assert store.load(lines, max_files=1)
        if stopped_after != "load":
            store.merge_current()
        if stopped_after == "panel":
            store.refresh_panel()
            rebuilt = panel_from_current(current_versions(store.valid().drop("load_id"))).select(*PANEL_COLUMNS)
            assert store.panel().exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(store.panel()).isEmpty()


def test_rerun_merges_a_load_that_a_stopped_run_left(spark, sf0001):
    store = ExtractStore(spark, new_work_dir(spark, "unmerged"))
    store.load(extract_lines(spark, sf0001))
    ingest_all(store, extract_lines(spark, sf0001), merge=True)
    assert_matches(ingest_jobs.current_report_table(store), sf0001, sql.UPSERT_CURRENT_REPORTS_SQL, KEY)


def test_a_small_load_writes_few_files_a_month_and_a_late_line_replaces_no_newer_one(spark, tmp_path):
    # Made-up reports: the newer count arrives first, in a batch of its own.
    newer, older, other = [("2021-05-01", 9, 2), ("2021-05-01", 4, 1), ("2021-06-01", 7, 1)]
    root, landing, ckpt = (str(tmp_path / name) for name in ("out", "landing", "checkpoint"))
    for number, batch in enumerate([[newer], [older, other]]):
        rows = [(number * 10 + i, "f", datetime(2022, 1, day), 1, month, cases) for i, (month, cases, day) in enumerate(batch)]
        lines = spark.createDataFrame(rows, "line_no long, src_file string, received_at timestamp, cd_municipio long, dt_notificacao string, qntd_casos long")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA if f.name not in lines.columns]
        lines.select("*", *missing).repartition(4).write.mode("append").parquet(landing)
        run_to_end(start_upsert(read_line_stream(spark, landing), root, ckpt))
    assert {(str(r["period"]), r["qntd_casos"]) for r in current_table(spark, root).collect()} == {("2021-05-01", 9), ("2021-06-01", 7)}
    months = [os.path.join(root, "current", d) for d in os.listdir(os.path.join(root, "current")) if d.startswith("period=")]
    assert [sum(f.endswith(".parquet") for f in os.listdir(m)) for m in months] == [1, 1]


def test_stream_restart_from_checkpoint(spark, sf0001, tmp_path):
    # Land the extract as several files so the stream sees several micro-batches.
    landing = str(tmp_path / "landing")
    lines = extract_lines(spark, sf0001)
    lines.repartition(6, "src_file").write.parquet(landing)
    root = str(tmp_path / "out")
    ckpt = str(tmp_path / "ckpt")
    first = start_upsert(read_line_stream(spark, landing, max_files_per_trigger=2), root, ckpt)
    run_to_end(first)
    # Restart the same query from its checkpoint: nothing new, nothing doubled.
    again = start_upsert(read_line_stream(spark, landing, max_files_per_trigger=2), root, ckpt)
    run_to_end(again)
    assert len(os.listdir(os.path.join(root, "valid"))) >= 3
    assert_matches(current_table(spark, root), sf0001, sql.UPSERT_CURRENT_REPORTS_SQL, KEY)
    stored = ingested_lines(spark, root)
    assert stored.count() == stored.select("line_no").distinct().count()


@pytest.mark.parametrize("module,name,query,key", [c for c in CASES if c[0] is stream_jobs], ids=[c[1] for c in CASES if c[0] is stream_jobs])
def test_streams_read_a_folder_of_part_files_in_batches(spark, sf0001, tmp_path, monkeypatch, module, name, query, key):
    monkeypatch.setattr(module, "FILES_PER_BATCH", 2)
    extract_lines(spark, sf0001).repartition(5, "line_no").write.parquet(str(tmp_path / "case_reports.parquet"))
    assert_matches(getattr(module, name)(spark, str(tmp_path)), sf0001, query, key)


def test_a_run_merges_a_long_backlog_once(spark, sf0001, tmp_path, monkeypatch):
    extract_lines(spark, sf0001).repartition(70, "line_no").write.parquet(str(tmp_path / "case_reports.parquet"))
    merged, real = [], extract_streams._merge_current
    monkeypatch.setattr(extract_streams, "_merge_current", lambda *a: merged.append(a[-1]) or real(*a))
    assert_matches(stream_jobs.stream_upsert_current(spark, str(tmp_path)), sf0001, sql.UPSERT_CURRENT_REPORTS_SQL, KEY)
    assert merged == [0]

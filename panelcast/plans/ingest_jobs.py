"""Ingest jobs over the delivered lines of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from panelcast.plans.ingest import ExtractStore, current_report_table, ingest_all
from panelcast.plans.inputs import extract_lines
from panelcast.session import new_work_dir
from panelcast.spec import EXTRACT_COLUMNS


def _valid_columns() -> list[str]:
    return list(EXTRACT_COLUMNS)


def ingest_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivered file, then run once more to show that a rerun adds
    nothing; return all loaded valid lines."""
    store = ExtractStore(spark, new_work_dir(spark, "ingest"))
    lines = extract_lines(spark, tables_dir)
    ingest_all(store, lines)
    ingest_all(store, lines)
    return store.valid().select(*_valid_columns())


def upsert_current_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and merge every delivered file; return the current-reports table."""
    store = ExtractStore(spark, new_work_dir(spark, "upsert"))
    ingest_all(store, extract_lines(spark, tables_dir), merge=True)
    return current_report_table(store)


def incremental_panel_refresh(spark: SparkSession, tables_dir: str, store: ExtractStore | None = None) -> DataFrame:
    """Apply the deliveries not yet in ``store`` one file at a time, in delivery order, refreshing
    only the panel buckets that each touches; return the stored panel.

    A run that was stopped anywhere goes on where it was.
    """
    store = store or ExtractStore(spark, new_work_dir(spark, "panel_refresh"))
    lines = extract_lines(spark, tables_dir)
    while True:
        store.merge_current()
        store.refresh_panel()
        if store.load(lines, max_files=1) is None:
            return store.panel()

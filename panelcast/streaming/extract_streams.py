"""Streaming ingest of extract lines.

Lines arrive as files in a landing folder and are read with the file stream
source (explicit schema, ``maxFilesPerTrigger`` bounding each micro-batch).
Every sink is a ``foreachBatch`` writer that stores the batch under its own
``batch_id`` folder with overwrite: Spark replays a batch with the same id and
the same lines after a restart, so a replay rewrites the same folder and no
line is stored twice.  Progress lives in the query's checkpoint folder.

Derived tables (current reports, national totals) are brought up to date only for
the months the batch touches: its lines meet those months' current rows, never all
stored lines.  The merged rows are written beside the table before they replace its
partitions, so a batch that was stopped half way finds them and no report is lost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.cleaning import current_versions, invalid_reason, valid_lines
from panelcast.plans.ingest import _current_columns, _exists
from panelcast.session import delete_folder
from panelcast.sources.extracts import EXTRACT_SCHEMA
from panelcast.sources.sinks import by_partition
from panelcast.spec import DATE_TEXT, ENTITY, EXTRACT_COLUMNS, PERIOD, TARGET


def read_line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Stream of extract lines from Parquet files arriving in ``landing``."""
    r = spark.readStream.schema(EXTRACT_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.parquet(landing)


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch_id={batch_id}")


def _store_lines(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Write the batch's valid lines and quarantined lines; return the valid ones."""
    valid = valid_lines(batch)
    by_partition(valid, PERIOD).write.mode("overwrite").partitionBy(PERIOD).parquet(_batch_path(root, "valid", batch_id))
    bad = batch.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
    bad.select("line_no", "src_file", ENTITY, DATE_TEXT, "reason").write.mode("overwrite").parquet(
        _batch_path(root, "quarantine", batch_id)
    )
    return valid


def stored_valid(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "valid")).drop("batch_id")


def _merge_current(spark: SparkSession, root: str, batch_valid: DataFrame, batch_id: int) -> DataFrame:
    """Let the batch's lines replace older current rows of their months; returns those months."""
    touched = batch_valid.select(PERIOD).distinct()
    lines = batch_valid.select(*[c for c in _current_columns() if c != PERIOD], PERIOD)
    path, merged = os.path.join(root, "current"), _batch_path(root, "merged", batch_id)
    stopped = _exists(spark, os.path.join(merged, "_SUCCESS"))
    if not stopped:
        if _exists(spark, path):
            known = spark.read.schema(lines.schema).parquet(path)
            known = known.join(F.broadcast(touched), on=PERIOD, how="left_semi")  # months: bounded by the calendar
            lines = lines.unionByName(known)
        current_versions(lines).select(*lines.columns).write.mode("overwrite").parquet(merged)
    rows = by_partition(spark.read.schema(lines.schema).parquet(merged), PERIOD)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD).parquet(path)
    if not stopped:
        delete_folder(spark, merged)
    return touched


@contextmanager
def _held(batch: DataFrame) -> Iterator[None]:
    """Read and compute the batch once for all that a sink writes."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ingest(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate and append streamed lines (valid lines by month, invalid ones to quarantine)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        with _held(batch):
            _store_lines(batch, batch_id, root)

    w = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_upsert(lines: DataFrame, root: str, checkpoint: str, totals: bool = False,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the current-reports table (and, with ``totals``, national monthly totals)
    up to date with streamed lines."""
    spark = lines.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _held(batch):
            touched = _merge_current(spark, root, _store_lines(batch, batch_id, root), batch_id)
            if totals:
                cur = spark.read.parquet(os.path.join(root, "current"))
                t = cur.join(F.broadcast(touched), on=PERIOD, how="left_semi").groupBy(PERIOD).agg(
                    F.coalesce(F.sum(TARGET), F.lit(0)).cast("long").alias("cases")
                )
                t.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD).parquet(
                    os.path.join(root, "totals")
                )

    w = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_file_counts(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running line and invalid-line counts per file, kept in streaming state;
    each batch stores the counts it updated."""
    invalid = invalid_reason().isNotNull()
    counts = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"), F.count_if(invalid).cast("long").alias("n_invalid")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(root, "file_counts", batch_id))

    w = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def latest_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per file as of the latest batch that updated it."""
    path = os.path.join(root, "file_counts")
    if not _exists(spark, path):
        return spark.createDataFrame([], "src_file string, n_lines bigint, n_invalid bigint")
    c = spark.read.parquet(path)
    latest = c.groupBy("src_file").agg(F.max(F.struct("batch_id", "n_lines", "n_invalid")).alias("_l"))
    return latest.select("src_file", "_l.n_lines", "_l.n_invalid")


def ingested_lines(spark: SparkSession, root: str) -> DataFrame:
    return stored_valid(spark, root).select(*EXTRACT_COLUMNS)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "current")).select(*_current_columns())


def totals_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "totals")).select(PERIOD, "cases")

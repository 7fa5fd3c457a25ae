"""Streaming jobs over the delivered lines of a tables folder.

The extract table itself is the landing data, one file or a folder of part files.  A run
takes all files that have arrived as one batch.  Every batch rewrites the current rows of its
months, so a number of batches that grew with the files would rewrite them ever more often.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import new_work_dir
from panelcast.sources.extracts import table_path
from panelcast.streaming.extract_streams import (
    current_table,
    ingested_lines,
    latest_file_counts,
    read_line_stream,
    run_to_end,
    start_file_counts,
    start_ingest,
    start_upsert,
    totals_table,
)

#: The most files in one batch; None for all that have arrived.
FILES_PER_BATCH: int | None = None


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = table_path(tables_dir, "case_reports")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_line_stream(spark, location, max_files_per_trigger=FILES_PER_BATCH)
    # A stream reads folders; a single file is picked out of its own.
    return read_line_stream(spark, tables_dir, glob=os.path.basename(location))


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, parsed lines appended by the streaming ingest."""
    out, ckpt = _dirs(spark, "stream_ingest")
    run_to_end(start_ingest(_stream(spark, tables_dir), out, ckpt))
    return ingested_lines(spark, out)


def stream_upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-reports table maintained by the streaming upsert."""
    out, ckpt = _dirs(spark, "stream_upsert")
    run_to_end(start_upsert(_stream(spark, tables_dir), out, ckpt))
    return current_table(spark, out)


def stream_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National monthly totals maintained while lines stream in."""
    out, ckpt = _dirs(spark, "stream_totals")
    run_to_end(start_upsert(_stream(spark, tables_dir), out, ckpt, totals=True))
    return totals_table(spark, out)


def stream_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and invalid-line counts per file from the streaming aggregation."""
    out, ckpt = _dirs(spark, "stream_counts")
    run_to_end(start_file_counts(_stream(spark, tables_dir), out, ckpt))
    return latest_file_counts(spark, out)

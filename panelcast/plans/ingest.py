"""Incremental, restartable loading of delivered extract files.

Store layout under one root folder (all Parquet, all in the shared folder):

``valid/``     valid lines, partitioned by ``period`` (month) and ``load_id``
``quarantine/`` invalid lines with a reason, partitioned by ``load_id``
``loaded/``    registry of loaded files, one folder per ``load_id``: the commit log
``current/``   one row per report key, partitioned by ``period``
``panel/``     the monthly panel, partitioned by a municipality bucket

A load writes its lines under a fresh ``load_id`` and commits by writing the
registry rows last.  Readers only see committed loads, so a load stopped half
way leaves nothing visible; the next run picks the same files up again.  Files
already in the registry are skipped, so re-running never adds a line twice.

``current`` and ``panel`` are derived tables: a merge recomputes only the months
(for ``current``) or municipality buckets (for ``panel``) that new lines touch,
from committed data, and overwrites just those partitions.  Re-running a merge
after a stop rebuilds the same partitions, so the tables heal themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.cleaning import current_versions, invalid_reason, valid_lines
from panelcast.operators.panel import PANEL_COLUMNS, panel_from_current
from panelcast.sources.sinks import by_partition
from panelcast.spec import DATE_TEXT, ENTITY, EXTRACT_COLUMNS, PERIOD

PANEL_BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def registry_rows(lines: DataFrame, load_id: str) -> DataFrame:
    """One row per file of ``lines``, in one partition.  Only these rows meet there: the lines are counted where they are."""
    files = lines.groupBy("src_file").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_lines"))
    return files.withColumn("load_id", F.lit(load_id)).repartition(1)


class ExtractStore:
    """The ingest store under ``root`` (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str, panel_buckets: int = PANEL_BUCKETS):
        self.spark = spark
        self.root = root
        self.panel_buckets = panel_buckets

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    # ---------------------------------------------------------------- commits
    def committed_loads(self) -> DataFrame:
        """Registry rows of committed loads: src_file, received_at, load_id, n_lines."""
        p = self.path("loaded")
        if not _exists(self.spark, p):
            schema = "src_file string, received_at timestamp, n_lines bigint, load_id string"
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(p)

    def _committed(self, df: DataFrame) -> DataFrame:
        ids = self.committed_loads().select("load_id").distinct()
        return df.join(ids, on="load_id", how="left_semi")

    # ------------------------------------------------------------------ reads
    def valid(self) -> DataFrame:
        """All committed valid lines."""
        p = self.path("valid")
        if not _exists(self.spark, p):
            return self.spark.createDataFrame([], _valid_schema(self.spark))
        return self._committed(self.spark.read.parquet(p))

    def quarantine(self) -> DataFrame:
        p = self.path("quarantine")
        if not _exists(self.spark, p):
            return self.spark.createDataFrame([], "line_no bigint, src_file string, cd_municipio bigint, dt_notificacao string, reason string, load_id string")
        return self._committed(self.spark.read.parquet(p))

    def current(self) -> DataFrame:
        p = self.path("current")
        if not _exists(self.spark, p):
            return current_versions(self.valid().drop("load_id"))
        return self.spark.read.parquet(p)

    def panel(self) -> DataFrame:
        return self.spark.read.parquet(self.path("panel")).select(*PANEL_COLUMNS)

    # ------------------------------------------------------------------- load
    def new_files(self, lines: DataFrame) -> DataFrame:
        """Lines of files not yet in the registry."""
        done = self.committed_loads().select("src_file").distinct()
        return lines.join(done, on="src_file", how="left_anti")

    def load(self, lines: DataFrame, max_files: int | None = None) -> str | None:
        """Load not-yet-loaded files of ``lines`` (all of them, or the first
        ``max_files`` in delivery order).  Returns the load id, or None when
        there was nothing new."""
        new = self.new_files(lines)
        if max_files is not None:
            files = new.select("src_file", "received_at").distinct()
            order = Window.orderBy("received_at", "src_file")
            picked = files.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= max_files)
            new = new.join(picked.select("src_file"), on="src_file", how="left_semi")
        new = new.cache()
        try:
            if new.isEmpty():
                return None
            load_id = uuid.uuid4().hex
            tagged = new.withColumn("load_id", F.lit(load_id))
            valid = valid_lines(tagged)
            (by_partition(valid, PERIOD).write.mode("append").partitionBy(PERIOD, "load_id").parquet(self.path("valid")))
            bad = tagged.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
            bad = bad.select("line_no", "src_file", ENTITY, DATE_TEXT, "reason", "load_id")
            bad.write.mode("append").partitionBy("load_id").parquet(self.path("quarantine"))
            # Commit: the registry rows are written last, as one file.
            registry_rows(new, load_id).write.mode("append").partitionBy("load_id").parquet(self.path("loaded"))
            return load_id
        finally:
            new.unpersist()

    # ------------------------------------------------------------------ merge
    def _pending(self, step: str) -> list[str]:
        """Committed loads that ``step`` has not finished with, also those of runs that were stopped."""
        loads = self.committed_loads().select("load_id").distinct()
        if _exists(self.spark, self.path(step)):
            loads = loads.join(self.spark.read.parquet(self.path(step)), "load_id", "left_anti")
        return [r["load_id"] for r in loads.collect()]

    def _finish(self, step: str, load_ids: list[str]) -> None:
        done = self.spark.createDataFrame([(i,) for i in load_ids], "load_id string")
        done.coalesce(1).write.mode("append").parquet(self.path(step))

    def merge_current(self) -> None:
        """Bring ``current`` up to date with every committed load not merged yet:
        recompute the months their lines touch from all committed lines and overwrite them."""
        pending = self._pending("merged")
        if not pending:
            return
        valid = self.valid()
        touched = valid.filter(F.col("load_id").isin(pending)).select(PERIOD).distinct()
        scope = valid.join(F.broadcast(touched), on=PERIOD, how="left_semi").drop("load_id")
        cur = current_versions(scope)
        cols = [c for c in _current_columns() if c != PERIOD] + [PERIOD]
        (
            by_partition(cur.select(*cols), PERIOD)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PERIOD)
            .parquet(self.path("current"))
        )
        self._finish("merged", pending)

    def refresh_panel(self) -> None:
        """Recompute the panel for the municipality buckets that loads not yet in it
        touch, from the current-reports table, and overwrite only those buckets."""
        pending = self._pending("in_panel")
        if not pending:
            return
        bucket = F.pmod(F.xxhash64(F.col(ENTITY)), F.lit(self.panel_buckets)).cast("int")
        touched = (
            self.valid().filter(F.col("load_id").isin(pending)).select(bucket.alias("_bucket")).distinct()
        )
        cur = self.current().withColumn("_bucket", bucket)
        # At most ``panel_buckets`` rows: a bounded broadcast.
        scope = cur.join(F.broadcast(touched), on="_bucket", how="left_semi").drop("_bucket")
        panel = panel_from_current(scope).withColumn("_bucket", bucket)
        (
            by_partition(panel, "_bucket").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket")
            .parquet(self.path("panel"))
        )
        self._finish("in_panel", pending)


def _current_columns() -> list[str]:
    """Columns of the current-reports table: the report key, the delivery of the
    current line, its date and values.  The typed name is not kept: it is not
    part of the report and varies between deliveries of one municipality."""
    rest = [c for c in EXTRACT_COLUMNS if c not in (ENTITY, "cd_unidade", "nm_municipio")]
    return [ENTITY, "cd_unidade", PERIOD, *rest]


def _valid_schema(spark: SparkSession):
    from panelcast.sources.extracts import EXTRACT_SCHEMA

    empty = spark.createDataFrame([], EXTRACT_SCHEMA)
    return valid_lines(empty).withColumn("load_id", F.lit("").cast("string")).schema


def ingest_all(store: ExtractStore, lines: DataFrame, max_files: int | None = None, merge: bool = False) -> list[str]:
    """Load every new file of ``lines`` in runs of ``max_files`` files (one run when
    None).  With ``merge`` every committed load, also one that a stopped run left, is merged into ``current``."""
    ids = []
    if merge:
        store.merge_current()
    while True:
        load_id = store.load(lines, max_files)
        if load_id is None:
            return ids
        ids.append(load_id)
        if merge:
            store.merge_current()
        if max_files is None:
            return ids


def current_report_table(store: ExtractStore) -> DataFrame:
    """The current-reports table in its published column order."""
    return store.current().select(*_current_columns())


__all__ = ["ExtractStore", "ingest_all", "current_report_table"]

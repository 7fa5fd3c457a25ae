"""Shared working folders for jobs that write tables or streaming checkpoints.

Jobs write under the folder the session names in ``spark.checkpoint.dir`` (a
location every executor can reach).  Only a local-mode session without that
setting falls back to a fresh temporary folder, which is then also set as the
checkpoint folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Working folders to delete at the end of the innermost :func:`intermediate_tables`.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        sc = None
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="panelcast-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root for one run.

    The root keeps its URI scheme, so a mounted ``file:`` folder stays one even
    where the cluster's default file system is another.
    """
    path = os.path.join(checkpoint_root(spark), "panelcast", f"{name}-{uuid.uuid4().hex[:12]}")
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the working folders that are made inside, once their reader's result is written.

    The folder of the result itself is to be named before.
    """
    outer = _passing.set([])
    try:
        yield
    finally:
        made = _passing.get()
        _passing.reset(outer)
        for path in made:
            delete_folder(spark, path)


class Scratch:
    """Intermediate tables of one job, written to the shared checkpoint folder.

    ``keep(df)`` writes a table and reads it back; ``drop(df)`` deletes a table that
    this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self._paths = spark, new_work_dir(spark, name), {}

    def keep(self, df):
        path = os.path.join(self.root, uuid.uuid4().hex[:12])
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (path, table)
        return table

    def drop(self, *tables) -> None:
        for table in tables:
            path, _ = self._paths.pop(id(table), (None, None))
            if path:
                delete_folder(self.spark, path)


def materialize(df, name: str = "materialized"):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage of tables that are re-read many times (feature tables
    feeding several model fits) and of wide plans whose optimisation would
    otherwise grow with the number of derived columns.  The written table lives
    in the shared folder, so it survives executor loss (unlike a local
    checkpoint), and it is columnar, so later projections read only what they use.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

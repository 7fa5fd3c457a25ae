"""Dense row positions without funnelling the table through one task.

A window ``row_number() OVER (ORDER BY ...)`` without ``PARTITION BY`` moves
every row into a single partition.  :func:`number_rows` numbers a whole table that it
writes in order.  Within groups of rows, :func:`with_positions` uses *buckets*: a
key that never decreases along the requested order (a municipality code for
municipality-then-date order, ``line_no div B`` for delivery order).  Counting
rows per bucket gives a table with one row per bucket; a running sum over that
small table yields each bucket's offset, which is joined back and added to a
``row_number`` computed inside the bucket.  The bucket table is accumulated over a
fixed number of key ranges, so no task sees all buckets, and it is joined back by key, which adaptive query
execution turns into a broadcast once its measured size is under the broadcast
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import materialize


#: Ranges of keys over which running totals are carried; only a table of this size is ordered in one task.
RANGES = 64


def running_totals(
    df: DataFrame, order_cols: Sequence[str | Column], value: str, before: str, total: str
) -> DataFrame:
    """Add ``before`` (sum of ``value`` over all earlier rows in ``order_cols`` order) and ``total``.

    Rows are dealt into ordered ranges; each range is summed, the few range sums are
    accumulated, and every range then counts on from its own start.  The dealt rows are
    written once, because range bounds are sampled anew whenever a plan runs again.
    """
    ranged = materialize(
        df.repartitionByRange(RANGES, *order_cols).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "_range",
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_sum").over(Window.partitionBy()).alias(total),
    )
    inside = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.join(F.broadcast(sums), "_range")
    return joined.withColumn(before, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop(
        "_range", "_start"
    )


def number_rows(
    df: DataFrame, order_cols: Sequence[str], pos_col: str = "pos", total_col: str | None = None, range_col: str | None = None
) -> DataFrame:
    """Add ``pos_col``, each row's 0-based place in ``order_cols`` order over the whole table.

    The rows are written once, sorted into as many consecutive ranges as a shuffle has partitions.  A
    row's place is its range's offset plus its place there, so nothing is sorted or computed again.
    ``total_col`` adds the number of rows, ``range_col`` the number of the row's range.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # The id holds the number of the partition above 33 bits for the place in it.
    written = materialize(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    written = written.withColumn("_range", F.shiftright("_at", 33))
    counts = written.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    added = {pos_col: F.col("_offset") + place}
    added |= {total_col: F.col("_total")} if total_col else {}
    added |= {range_col: F.col("_range")} if range_col else {}
    numbered = written.join(F.broadcast(offsets), "_range")
    return numbered.select(*df.columns, *[value.alias(name) for name, value in added.items()])


def bucket_offsets(
    df: DataFrame,
    bucket: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per (partition_cols, bucket): ``_rows``, ``_offset`` (rows in earlier
    buckets of the same partition) and ``_total`` (rows in the partition)."""
    counts = df.groupBy(*partition_cols, bucket).agg(F.count(F.lit(1)).alias("_rows"))
    if not partition_cols:
        return running_totals(counts, [bucket], "_rows", "_offset", "_total")
    w = Window.partitionBy(*partition_cols).orderBy(bucket)
    running = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*partition_cols)
    return counts.withColumns(
        {
            "_offset": F.coalesce(F.sum("_rows").over(running), F.lit(0)).cast("long"),
            "_total": F.sum("_rows").over(whole).cast("long"),
        }
    )


def with_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    bucket: str,
    partition_cols: Sequence[str] = (),
    pos_col: str = "pos",
    total_col: str | None = None,
) -> DataFrame:
    """Add ``pos_col`` = 0-based dense position of each row in ``order_cols`` order
    within ``partition_cols`` (the whole table when empty).

    ``bucket`` must be a column of ``df`` that is non-decreasing along
    ``order_cols``; rows of one bucket are numbered together, so a bucket should
    fit comfortably in one task.  With ``total_col`` the partition's row count is
    added as well.
    """
    offsets = bucket_offsets(df, bucket, partition_cols)
    keys = [*partition_cols, bucket]
    inner = Window.partitionBy(*keys).orderBy(*order_cols)
    joined = df.join(offsets, on=keys, how="inner")
    out = joined.withColumn(
        pos_col, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long")
    )
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_rows", "_offset", "_total")

"""Gap filling by row position: linear interpolation, forward and backward fill.

For every value column the nearest non-NULL neighbour before and after each row
is found with running ``last(..., ignorenulls)`` windows (one ascending, one
descending: never a frame ending at ``UNBOUNDED FOLLOWING``, which is quadratic).

Work is partitioned by ``partition_cols`` (e.g. the municipality) and, inside
them, by an optional ``bucket`` column that follows the order (e.g. the month,
or ``line_no div B`` for whole-file order).  Neighbours missing inside a bucket
are taken from a per-bucket summary (first / last non-NULL point of each
bucket) carried across buckets on that small table and joined back.  So a hot
municipality or a whole-file fill is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINEAR = "linear"            # interior gaps linear, trailing gaps take the last value
LINEAR_BOTH = "linear_both"  # as LINEAR, and leading gaps take the first value
FORWARD = "forward"          # last earlier value only
BACKWARD = "backward"        # next later value only
METHODS = (LINEAR, LINEAR_BOTH, FORWARD, BACKWARD)


def _point(pos: str, c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))


def fill_gaps(
    df: DataFrame,
    cols: Sequence[str],
    pos: str,
    method: str = LINEAR,
    partition_cols: Sequence[str] = (),
    bucket: str | None = None,
) -> DataFrame:
    """Fill NULLs of ``cols`` along ``pos`` (a dense position) within ``partition_cols``.

    Non-NULL values never change.  ``pos`` must be unique within a partition.
    """
    if method not in METHODS:
        raise ValueError(f"unknown fill method {method!r}; expected one of {METHODS}")
    want_prev = method != BACKWARD
    want_next = method != FORWARD

    keys = [*partition_cols] + ([bucket] if bucket else [])
    asc = Window.partitionBy(*keys).orderBy(F.col(pos).asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*keys).orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, 0)

    work = df
    local = {}
    for c in cols:
        if want_prev:
            local[f"_prev_{c}"] = F.last(_point(pos, c), ignorenulls=True).over(asc)
        if want_next:
            local[f"_next_{c}"] = F.last(_point(pos, c), ignorenulls=True).over(desc)
    work = work.withColumns(local)

    if bucket:
        # Per-bucket first / last non-NULL points, carried across buckets.
        summary = df.groupBy(*keys).agg(
            *[F.min(_point(pos, c)).alias(f"_first_{c}") for c in cols],
            *[F.max(_point(pos, c)).alias(f"_last_{c}") for c in cols],
        )
        before = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.col(bucket).asc())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        after = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.col(bucket).desc())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carried = {}
        for c in cols:
            if want_prev:
                carried[f"_cprev_{c}"] = F.last(f"_last_{c}", ignorenulls=True).over(before)
            if want_next:
                carried[f"_cnext_{c}"] = F.last(f"_first_{c}", ignorenulls=True).over(after)
        summary = summary.withColumns(carried).select(*keys, *carried.keys())
        work = work.join(summary, on=keys, how="left")
        merged = {}
        for c in cols:
            if want_prev:
                merged[f"_prev_{c}"] = F.coalesce(f"_prev_{c}", f"_cprev_{c}")
            if want_next:
                merged[f"_next_{c}"] = F.coalesce(f"_next_{c}", f"_cnext_{c}")
        work = work.withColumns(merged).drop(*carried.keys())

    p = F.col(pos)
    filled = {}
    for c in cols:
        v = F.col(c)
        prev = F.col(f"_prev_{c}") if want_prev else None
        nxt = F.col(f"_next_{c}") if want_next else None
        if method == FORWARD:
            value = F.coalesce(v, prev["v"])
        elif method == BACKWARD:
            value = F.coalesce(v, nxt["v"])
        else:
            v0, p0, v1, p1 = prev["v"], prev["p"], nxt["v"], nxt["p"]
            interior = v0 + (v1 - v0) * (p - p0).cast("double") / (p1 - p0).cast("double")
            value = (
                F.when(v.isNotNull(), v)
                .when(prev.isNotNull() & nxt.isNotNull(), interior)
                .when(prev.isNotNull(), v0)
            )
            if method == LINEAR_BOTH:
                value = value.when(nxt.isNotNull(), v1)
        filled[c] = value
    helper = [f"_{k}_{c}" for c in cols for k in ("prev", "next")]
    return work.withColumns(filled).drop(*helper)

"""Delivery reconciliation: manifest vs lines, repeated keys, revisions, delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parsing import month_index, utc_date
from panelcast.operators.cleaning import REPORT_KEY
from panelcast.spec import COUNTS, PERIOD, TARGET, WEATHER

OK = "ok"
NOT_IN_MANIFEST = "not_in_manifest"
NEVER_ARRIVED = "never_arrived"
COUNT_MISMATCH = "count_mismatch"


def validate_deliveries(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per file seen in the manifest or the lines, with declared and actual
    line counts and a status.  Repeated identical manifest rows count once."""
    listed = manifest.select("src_file", "cd_regional", "declared_rows").distinct().withColumn("_listed", F.lit(True))
    actual = lines.groupBy("src_file").agg(F.count(F.lit(1)).cast("long").alias("actual_rows"))
    both = listed.join(actual, on="src_file", how="full_outer")
    n = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_listed").isNull(), F.lit(NOT_IN_MANIFEST))
        .when((n == 0) & (F.col("declared_rows") > 0), F.lit(NEVER_ARRIVED))
        .when(n != F.col("declared_rows"), F.lit(COUNT_MISMATCH))
        .otherwise(F.lit(OK))
    )
    return both.select("src_file", "cd_regional", "declared_rows", n.alias("actual_rows"), status.alias("status"))


def delivery_problems(report: DataFrame) -> dict[str, int]:
    """Number of files by status, other than 'ok'."""
    return {r["status"]: r["count"] for r in report.filter(F.col("status") != OK).groupBy("status").count().collect()}


def duplicate_keys(valid: DataFrame) -> DataFrame:
    """Report keys with two or more valid lines, how many distinct versions of the
    counts and weather texts they carry, and their first and last line numbers.

    ``valid`` must keep the weather as delivered text (compare exactly)."""
    per_version = valid.groupBy(*REPORT_KEY, *COUNTS, *WEATHER).agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"), F.max("line_no").alias("_last")
    )
    out = per_version.groupBy(*REPORT_KEY).agg(
        F.sum("_n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.min("_first").alias("first_line_no"),
        F.max("_last").alias("last_line_no"),
    )
    return out.filter("n_lines >= 2")


def revision_history(valid: DataFrame) -> DataFrame:
    """First and current delivered case count of every key delivered at least twice."""
    first = F.min(F.struct("received_at", "line_no", TARGET)).alias("_first")
    last = F.max(F.struct("received_at", "line_no", TARGET)).alias("_last")
    g = valid.groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).cast("long").alias("n_lines"), first, last)
    return g.filter("n_lines >= 2").select(
        *REPORT_KEY,
        "n_lines",
        F.col(f"_first.{TARGET}").alias("first_cases"),
        F.col(f"_last.{TARGET}").alias("final_cases"),
        F.col("_first.received_at").alias("first_received_at"),
        F.col("_last.received_at").alias("final_received_at"),
    )


def reporting_delay_profile(valid: DataFrame) -> DataFrame:
    """Per (period, delay in months) the number of keys first arriving with that
    delay and their first-delivered cases.  Months of arrival are taken in UTC."""
    first = valid.groupBy(*REPORT_KEY).agg(F.min(F.struct("received_at", "line_no", TARGET)).alias("_f"))
    delay = (month_index(utc_date(F.col("_f.received_at"))) - month_index(F.col(PERIOD))).cast("int")
    return (
        first.withColumn("delay_months", delay)
        .groupBy(PERIOD, "delay_months")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_keys"),
            F.coalesce(F.sum(F.col(f"_f.{TARGET}")), F.lit(0)).cast("long").alias("cases"),
        )
    )

"""Cleaning jobs: from delivered extract lines to cleaned lines and the panel."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_parts
from panelcast.functions.flags import presence_flags as flag_columns
from panelcast.functions.parsing import month_index, notification_date, weather_number
from panelcast.operators import cleaning, gapfill
from panelcast.operators.panel import PANEL_COLUMNS
from panelcast.operators.panel import monthly_panel as build_panel
from panelcast.operators.positions import number_rows, with_positions
from panelcast.operators.profiles import null_profile as profile_columns
from panelcast.operators.profiles import zero_share
from panelcast.plans.inputs import extract_lines
from panelcast.session import intermediate_tables, materialize, new_work_dir
from panelcast.sources.extracts import read_extract_files, typed_lines
from panelcast.sources.sinks import read_semicolon_csv, write_parquet, write_semicolon_csv
from panelcast.spec import CONTENT_COLUMNS, DATE_TEXT, ENTITY, EXTRACT_COLUMNS, TEMP, WEATHER

log = logging.getLogger(__name__)


def read_raw_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read delivered TSV extract files into typed lines (weather as doubles)."""
    return typed_lines(read_extract_files(spark, paths))


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather texts with exact missing-value tokens turned into NULL; logs how many."""
    lines = extract_lines(spark, tables_dir)
    log.info("missing-value tokens replaced: %s", cleaning.token_counts(lines).first().asDict())
    return cleaning.null_tokens(lines)


def zero_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed temperature with exact zeros as NULL, flagging converted lines; logs how many."""
    lines = extract_lines(spark, tables_dir)
    log.info("zero temperatures converted: %d", cleaning.count_zero_temperatures(lines))
    return cleaning.zero_temperature(lines)


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivered line of each group of exact copies and the group size; logs how many copies went."""
    kept = materialize(cleaning.exact_copies(extract_lines(spark, tables_dir)), "distinct_lines")
    log.info("exact copies removed: %d", kept.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()[0])
    return kept


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose notification date parses, with the parsed date; logs how many lines have none."""
    lines = extract_lines(spark, tables_dir)
    log.info("lines without a valid date: %d", lines.filter(notification_date(F.col(DATE_TEXT)).isNull()).count())
    return cleaning.parse_dates(lines).select("line_no", DATE_TEXT)


def file_order_fill(lines: DataFrame, method: str) -> DataFrame:
    """Fill the parsed weather of all lines by position in delivery order,
    ignoring municipality (the compatibility fill).

    Every column of ``lines`` is written on the way, so pass only those that are needed.  The last
    known values are carried over the ranges of the written table, whose number does not grow with it.
    """
    pos = number_rows(cleaning.parse_weather(lines), ["line_no"], pos_col="_pos", range_col="_range")
    return gapfill.fill_gaps(pos, WEATHER, "_pos", method, bucket="_range").drop("_pos", "_range")


def interpolate_file_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear interpolation over the whole file in delivery order; leading gaps stay."""
    lines = extract_lines(spark, tables_dir)
    return file_order_fill(lines.select("line_no", *WEATHER), gapfill.LINEAR)


def entity_order_fill(lines: DataFrame, method: str) -> DataFrame:
    """Valid, de-duplicated lines with weather filled within each municipality in
    (date, line_no) order.  Work is bucketed by (municipality, month), so a
    municipality with very many lines is spread over many tasks."""
    kept = cleaning.drop_exact_copies(lines)
    valid = kept.filter(F.col(ENTITY).isNotNull()).withColumn(DATE_TEXT, notification_date(F.col(DATE_TEXT)))
    valid = valid.filter(F.col(DATE_TEXT).isNotNull())
    parsed = cleaning.parse_weather(valid).withColumn("_bucket", month_index(F.col(DATE_TEXT)))
    pos = with_positions(parsed, [DATE_TEXT, "line_no"], bucket="_bucket", partition_cols=[ENTITY], pos_col="_pos")
    filled = gapfill.fill_gaps(pos, WEATHER, "_pos", method, partition_cols=[ENTITY], bucket="_bucket")
    return filled.drop("_pos", "_bucket")


def interpolate_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear interpolation within each municipality; leading gaps stay."""
    lines = extract_lines(spark, tables_dir)
    return entity_order_fill(lines, gapfill.LINEAR).select("line_no", *WEATHER)


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry each municipality's last known weather forward (never reads later rows)."""
    lines = extract_lines(spark, tables_dir)
    return entity_order_fill(lines, gapfill.FORWARD).select("line_no", *WEATHER)


def backward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill each municipality's gaps from the next known weather value."""
    lines = extract_lines(spark, tables_dir)
    return entity_order_fill(lines, gapfill.BACKWARD).select("line_no", *WEATHER)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every line whose date parses."""
    dated = cleaning.parse_dates(extract_lines(spark, tables_dir))
    parts = calendar_parts(F.col(DATE_TEXT))
    return dated.select("line_no", DATE_TEXT, *[e.alias(n) for n, e in parts.items()])


def presence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 presence flags of rain, wind and the nine sub-counts for every line."""
    typed = typed_lines(extract_lines(spark, tables_dir))
    return typed.select("line_no", *[e.alias(n) for n, e in flag_columns().items()])


def preview_reports(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n lines in delivery order, exactly as delivered."""
    return extract_lines(spark, tables_dir).orderBy("line_no").limit(n)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column type, non-NULL and NULL counts of the typed extract lines."""
    return profile_columns(typed_lines(extract_lines(spark, tables_dir)))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines with their reason, written to a quarantine table."""
    q = cleaning.quarantine(extract_lines(spark, tables_dir))
    path = new_work_dir(spark, "quarantine")
    write_parquet(q, path)
    return spark.read.parquet(path)


@dataclass
class CleanResult:
    """Cleaned table and the reports the cleaning job produces."""

    table: DataFrame
    reports: dict[str, DataFrame | int] = field(default_factory=dict)


CLEAN_COLUMNS = [*EXTRACT_COLUMNS, "year", "month", "day", "day_of_week", "week_of_year", "day_of_year"]


def fill_and_deduplicate(lines: DataFrame) -> DataFrame:
    """The first half of the compatibility cleaning order: mark missing weather
    (temperature 0 too), fill across the whole table in delivery order (linear,
    then last, then first value), then drop exact copies (after filling).

    The other columns take part as a digest and come back for the lines that stay.
    """
    rest = cleaning.row_digest([c for c in CONTENT_COLUMNS if c not in WEATHER])
    filled = file_order_fill(lines.select("line_no", rest.alias("_rest"), *WEATHER), gapfill.LINEAR_BOTH)
    kept = filled.groupBy("_rest", *WEATHER).agg(F.min("line_no").alias("line_no")).drop("_rest")
    return lines.drop(*WEATHER).join(kept, "line_no").select(*lines.columns)


def finish_clean(kept: DataFrame) -> DataFrame:
    """The second half: drop unparseable dates, add calendar parts and flags."""
    dated = cleaning.parse_dates(kept)
    parts = calendar_parts(F.col(DATE_TEXT))
    out = dated.withColumns({**parts, **flag_columns()})
    return out.select(*CLEAN_COLUMNS, *flag_columns().keys())


def clean_lines(lines: DataFrame) -> DataFrame:
    """The compatibility cleaning job without its reports."""
    return finish_clean(fill_and_deduplicate(lines))


def run_clean(spark: SparkSession, lines: DataFrame, out_path: str) -> CleanResult:
    """Run the cleaning job: profile, clean, overwrite ``out_path``, report.

    Counts are logged; the other reports are tables beside ``out_path``.

    The filled, de-duplicated lines are written once (cutting the lineage of the
    whole-file fill); the counts and the final table are derived from them.
    """
    reports: dict[str, DataFrame | int] = {}
    reports["nulls_before"] = profile_columns(typed_lines(lines))
    counts = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(weather_number(F.col(TEMP)) == 0.0).alias("temperature_zeros"),
    ).first()
    with intermediate_tables(spark):
        kept = materialize(fill_and_deduplicate(lines), "clean_kept")
        n_kept = kept.count()
        write_parquet(finish_clean(kept), out_path)
    table = spark.read.parquet(out_path)
    n_out = table.count()
    reports["temperature_zeros_to_null"] = counts["temperature_zeros"]
    reports["duplicates_removed"] = counts["lines"] - n_kept
    reports["bad_dates_removed"] = n_kept - n_out
    reports["nulls_after"] = profile_columns(table)
    reports["zero_share"] = zero_share(table)
    reports["preview"] = table.orderBy("line_no").limit(5)
    for k, v in reports.items():
        if isinstance(v, int):
            log.info("clean_reports %s: %d", k, v)
        else:
            write_parquet(v, f"{out_path}-{k}")
            reports[k] = spark.read.parquet(f"{out_path}-{k}")
    return CleanResult(table, reports)


def clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compatibility cleaning job over all delivered lines: the classic order
    (fill over the whole file, then de-duplicate, then drop bad dates)."""
    path = new_work_dir(spark, "clean_reports")
    return run_clean(spark, extract_lines(spark, tables_dir), path).table.select(
        *CLEAN_COLUMNS, *flag_columns().keys()
    )


def shared_table_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table as later stages read it: written as shared ``;``-separated text and read back."""
    cleaned = clean_reports(spark, tables_dir)
    path = new_work_dir(spark, "shared_table")
    write_semicolon_csv(cleaned, path)
    return read_semicolon_csv(spark, path, cleaned.schema)


def write_panel(panel: DataFrame, path: str) -> None:
    """Overwrite the panel table, partitioned by year."""
    write_parquet(panel, path, partition_by=["year"])


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*PANEL_COLUMNS)


def monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default cleaning into one row per municipality and month, written
    partitioned by year and read back."""
    path = new_work_dir(spark, "monthly_panel")
    write_panel(build_panel(extract_lines(spark, tables_dir)), path)
    return read_panel(spark, path)


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly panel as a lazy plan (no write), for jobs that start from it."""
    return build_panel(extract_lines(spark, tables_dir))

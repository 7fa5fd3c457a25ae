"""Line-level cleaning of delivered extract lines.

Every step is a projection, a filter or a hash aggregate, so it runs in one
pass with map-side partial aggregation: no sort and no single-partition step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parsing import (
    MISSING_TOKENS,
    month_start,
    notification_date,
    temperature_number,
    token_to_null,
    weather_number,
)
from panelcast.spec import CONTENT_COLUMNS, DATE_TEXT, ENTITY, TEMP, UNIT, WEATHER

REPORT_KEY = [ENTITY, UNIT, "period"]

MISSING_MUNICIPIO = "missing_municipio"
BAD_DATE = "bad_date"


def null_tokens(lines: DataFrame, cols: Sequence[str] = WEATHER) -> DataFrame:
    """``line_no`` and ``cols`` with exact missing-value tokens turned into NULL."""
    return lines.select("line_no", *[token_to_null(F.col(c)).alias(c) for c in cols])


def token_counts(lines: DataFrame, cols: Sequence[str] = WEATHER) -> DataFrame:
    """One row: number of texts replaced by :func:`null_tokens`, per column."""
    return lines.agg(*[F.count_if(F.col(c).isin(MISSING_TOKENS)).alias(c) for c in cols])


def zero_temperature(lines: DataFrame) -> DataFrame:
    """``line_no``, the parsed temperature with exact zeros as NULL, and ``converted``."""
    raw = weather_number(F.col(TEMP))
    return lines.select(
        "line_no",
        temperature_number(F.col(TEMP)).alias(TEMP),
        F.coalesce(raw == 0.0, F.lit(False)).alias("converted"),
    )


def count_zero_temperatures(lines: DataFrame) -> int:
    """How many temperatures :func:`zero_temperature` converts."""
    return zero_temperature(lines).filter("converted").count()


def parse_weather(lines: DataFrame, zero_temperature_missing: bool = True) -> DataFrame:
    """Weather texts to doubles; optionally a zero temperature to NULL."""
    exprs = {c: weather_number(F.col(c)) for c in WEATHER}
    if zero_temperature_missing:
        exprs[TEMP] = temperature_number(F.col(TEMP))
    return lines.withColumns(exprs)


def row_digest(cols: Sequence[str]) -> Column:
    """32 bytes (SHA-256) that stand for the values of text and integer columns.

    Every value is written after its length and a NULL as a sign of its own, so only equal rows are
    written alike, and NULLs equal each other.
    """
    texts = [F.col(c).cast("string") for c in cols]
    written = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*written), 256))


def exact_copies(lines: DataFrame, content: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """One row per group of lines equal in ``content`` (NULLs equal, exact text):
    the lowest ``line_no``, its ``src_file`` and the group size ``copies``."""
    first = F.min(F.struct("line_no", "src_file")).alias("_first")
    return (
        lines.groupBy(row_digest(content).alias("_digest"))
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select("_first.line_no", "_first.src_file", "copies")
    )


def drop_exact_copies(lines: DataFrame, content: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Keep only the first delivered line (lowest ``line_no``) of every group of exact copies.

    Implemented as a left-semi join of the lines with the kept ``line_no``s, which
    keeps every column without carrying them through the aggregate.
    """
    kept = lines.groupBy(row_digest(content).alias("_digest")).agg(F.min("line_no").alias("line_no")).select("line_no")
    return lines.join(kept, on="line_no", how="left_semi")


def parse_dates(lines: DataFrame) -> DataFrame:
    """Lines whose notification date parses, with ``dt_notificacao`` as a date."""
    d = notification_date(F.col(DATE_TEXT))
    return lines.withColumn(DATE_TEXT, d).filter(F.col(DATE_TEXT).isNotNull())


def invalid_reason():
    """'missing_municipio' when the code is NULL, else 'bad_date' when the date does not parse."""
    return (
        F.when(F.col(ENTITY).isNull(), F.lit(MISSING_MUNICIPIO))
        .when(notification_date(F.col(DATE_TEXT)).isNull(), F.lit(BAD_DATE))
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, with the delivered date text and the reason."""
    return (
        lines.withColumn("reason", invalid_reason())
        .filter(F.col("reason").isNotNull())
        .select("line_no", "src_file", ENTITY, DATE_TEXT, "reason")
    )


def valid_lines(lines: DataFrame, parse_weather: bool = True) -> DataFrame:
    """Valid lines (municipality present, date parses) with ``dt_notificacao`` as a
    date and ``period`` its month; weather parsed to doubles (zeros kept) unless
    ``parse_weather`` is False, when the delivered texts are kept."""
    d = notification_date(F.col(DATE_TEXT))
    out = lines.filter(F.col(ENTITY).isNotNull()).withColumn(DATE_TEXT, d).filter(F.col(DATE_TEXT).isNotNull())
    cols = {"period": month_start(F.col(DATE_TEXT))}
    if parse_weather:
        cols.update({c: weather_number(F.col(c)) for c in WEATHER})
    return out.withColumns(cols)


def current_versions(valid: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """One row per report key: the line with the latest ``received_at``, then the
    highest ``line_no``.

    ``max(struct(received_at, line_no, ...))`` is an ordinary aggregate, so it is
    combined map-side before the shuffle; a key delivered many times (or a hot
    municipality with many units) does not pile up in one task.
    """
    payload = [c for c in valid.columns if c not in key and c not in ("received_at", "line_no")]
    latest = F.max(F.struct("received_at", "line_no", *payload)).alias("_cur")
    out = valid.groupBy(*key).agg(latest)
    return out.select(*key, *[F.col(f"_cur.{c}").alias(c) for c in ["received_at", "line_no", *payload]])

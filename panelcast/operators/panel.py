"""Monthly panel: one row per municipality and month from the delivered lines.

valid lines -> current version per report key (municipality, unit, month)
-> sum over units per municipality and month -> weather gaps filled within each
municipality -> calendar parts and presence flags.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.flags import presence_flags
from panelcast.operators.cleaning import REPORT_KEY, current_versions, valid_lines
from panelcast.operators.gapfill import LINEAR_BOTH, fill_gaps
from panelcast.spec import COUNTS, ENTITY, FLAG_SOURCES, PERIOD, TEMP, WEATHER

#: Delivered lines for each task that works on whole months or municipalities.
LINES_PER_TASK = 250_000

PANEL_COLUMNS = [ENTITY, PERIOD, *COUNTS, *WEATHER, "year", "month", *FLAG_SOURCES]


def aggregate_units(current: DataFrame) -> DataFrame:
    """Sum counts over a municipality's units per month (NULL if all NULL) and
    average the non-NULL unit weather values (temperature 0 is not a reading)."""
    temp = F.when(F.col(TEMP) != 0.0, F.col(TEMP))
    return current.groupBy(ENTITY, PERIOD).agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTS],
        *[F.avg(temp if c == TEMP else F.col(c)).alias(c) for c in WEATHER],
    )


def dealt_out(table: DataFrame, lines: DataFrame, *keys: str) -> DataFrame:
    """``table`` dealt out by ``keys`` for all aggregates and windows that follow.

    The number of tasks follows the number of delivered lines, so what a task sorts and holds does
    not grow with the table.
    """
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, ceil(lines.count() / LINES_PER_TASK))
    return table.repartition(tasks, *keys)


def fill_entity_weather(panel: DataFrame) -> DataFrame:
    """Fill weather gaps per municipality in period order: linear by row position
    between neighbours, else the last earlier value, else the first later one."""
    w = Window.partitionBy(ENTITY).orderBy(PERIOD)
    numbered = panel.withColumn("_pos", F.row_number().over(w))
    return fill_gaps(numbered, WEATHER, "_pos", LINEAR_BOTH, partition_cols=[ENTITY]).drop("_pos")


def finish_panel(panel: DataFrame) -> DataFrame:
    """Add year, month and presence flags and fix the column order."""
    out = panel.withColumns(
        {"year": F.year(PERIOD), "month": F.month(PERIOD), **presence_flags()}
    )
    return out.select(*PANEL_COLUMNS)


def monthly_reports(lines: DataFrame) -> DataFrame:
    """One row per municipality and month from raw extract lines, weather gaps left open.

    Few lines are replaced by later ones, so they are dealt out before they are compared: a task that
    reads a large file would have to sort all of its lines, only to send nearly as many on.
    """
    needed = valid_lines(lines).select(*REPORT_KEY, "received_at", "line_no", *COUNTS, *WEATHER)
    return aggregate_units(current_versions(dealt_out(needed, lines, ENTITY, PERIOD)))


def monthly_panel(lines: DataFrame) -> DataFrame:
    """The default cleaned panel from raw extract lines (text weather)."""
    return finish_panel(fill_entity_weather(dealt_out(monthly_reports(lines), lines, ENTITY)))


def panel_from_current(current: DataFrame) -> DataFrame:
    """The panel from an already merged current-reports table."""
    return finish_panel(fill_entity_weather(dealt_out(aggregate_units(current), current, ENTITY)))


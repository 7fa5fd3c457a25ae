"""0/1 presence flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.spec import FLAG_SOURCES


def positive_flag(c: Column) -> Column:
    """1 when the value is above 0, else 0; NULL, NaN and negatives give 0."""
    return F.when((c > 0) & ~F.isnan(c.cast("double")), 1).otherwise(0).cast("int")


def presence_flags(sources: dict[str, str] | None = None) -> dict[str, Column]:
    """Flag name -> expression for every flag of the cleaned table."""
    sources = sources or FLAG_SOURCES
    return {name: positive_flag(F.col(src)) for name, src in sources.items()}

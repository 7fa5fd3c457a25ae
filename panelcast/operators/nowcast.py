"""Nowcasting: what recent, still incomplete months will add up to.

Each report key is reduced to the changes that its versions made to the national total,
by months of delay.  Everything after that first aggregate is a table of months x delays.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.parsing import month_index, utc_date
from panelcast.operators.cleaning import REPORT_KEY
from panelcast.session import materialize
from panelcast.spec import PERIOD, TARGET

HORIZON = 24


def reported_changes(valid: DataFrame) -> DataFrame:
    """``period``, ``delay`` (whole months until the lines came, 0 if early) and by how many cases they changed the total."""
    delay = F.greatest(month_index(utc_date("received_at")) - month_index(PERIOD), F.lit(0))
    cases = F.coalesce(F.col(TARGET), F.lit(0))
    last = F.max(F.struct("received_at", "line_no", cases.alias("cases")))["cases"]
    versions = valid.groupBy(*REPORT_KEY, delay.alias("delay")).agg(last.alias("cases"))
    before = F.lag("cases", 1, 0).over(Window.partitionBy(*REPORT_KEY).orderBy("delay"))
    changes = versions.withColumn("change", F.col("cases") - before)
    return changes.groupBy(PERIOD, "delay").agg(F.sum("change").alias("change"))


def growth_factors(changes: DataFrame, as_of: datetime.date, horizon: int = HORIZON) -> DataFrame:
    """``delay`` d and ``growth``: how much months grew from d to d + 1 months after their end, by ``as_of``."""
    known = changes.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(horizon)))).groupBy(PERIOD, "at")
    known = known.agg(F.sum(F.when(F.col("delay") <= F.col("at"), F.col("change")).otherwise(0)).alias("known"))
    later = F.lead("known").over(Window.partitionBy(PERIOD).orderBy("at"))
    steps = known.withColumn("later", later).filter(month_index(PERIOD) + F.col("at") + 1 <= month_index(F.lit(as_of)))
    growth = F.when(F.sum("known") == 0, 1.0).otherwise(F.try_divide(F.sum("later"), F.sum("known")))
    return steps.filter(F.col("at") < horizon).groupBy(F.col("at").alias("delay")).agg(growth.alias("growth"))


def nowcast(valid: DataFrame, as_of: datetime.date, horizon: int = HORIZON) -> DataFrame:
    """Per month with lines by the end of ``as_of``'s month: cases reported by then, their estimated and their final sum.

    Lines that come later change ``final_cases`` only.
    """
    changes = materialize(reported_changes(valid), "reported_changes")
    age = month_index(F.lit(as_of)) - month_index(PERIOD)
    months = (
        changes.filter(age >= 0)
        .groupBy(PERIOD, age.alias("age"))
        .agg(
            F.sum(F.when(F.col("delay") <= age, F.col("change"))).alias("reported"),
            F.sum("change").alias("final_cases"),
        )
        .filter(F.col("reported").isNotNull())
    )
    to_come = F.when(F.col("age") < horizon, F.sequence(F.col("age"), F.lit(horizon - 1)))
    steps = months.select("*", F.explode_outer(to_come).alias("delay"))
    grown = steps.join(growth_factors(changes, as_of, horizon), "delay", "left")
    estimate = F.col("reported") * F.product(F.coalesce("growth", F.lit(1.0)))
    return grown.groupBy(PERIOD, "age", "reported", "final_cases").agg(estimate.alias("estimate")).select(
        PERIOD, "age", "reported", "estimate", "final_cases"
    )

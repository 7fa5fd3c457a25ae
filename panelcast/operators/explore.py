"""Exploratory summaries of the monthly panel.

Everything is a grouped or global aggregate.  Groups here are calendar months
(12) or periods (bounded by the calendar), so the small result tables that are
joined back are broadcast with a bound that does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.stats import pearson
from panelcast.operators.features import lag_columns
from panelcast.session import materialize
from panelcast.spec import ENTITY, EXPLORE_LAGS, PERIOD, RAIN, TARGET, TEMP, WIND

CLIMATE = [TARGET, RAIN, TEMP, WIND]

# Symptom label -> count column, in chart order.
SYMPTOMS = {
    "fever": "qntd_febre",
    "vomit": "qntd_vomito",
    "nausea": "qntd_nausea",
    "bleeding": "qntd_sangramento",
}
MIN_SHARE = 0.1


def period_totals(panel: DataFrame) -> DataFrame:
    """Total cases per period over all municipalities; NULLs count as 0."""
    return (
        panel.filter(F.col(PERIOD).isNotNull())
        .groupBy(PERIOD)
        .agg(F.coalesce(F.sum(TARGET), F.lit(0)).cast("long").alias("cases"))
    )


def symptom_shares(panel: DataFrame) -> DataFrame:
    """Each symptom's cases as a percent of all cases, plus the remainder 'other'.

    Symptoms overlap, so the four can exceed 100; 'other' is max(0, 100 - sum).
    Shares under 0.1 are dropped; ``pct_of_slices`` rescales the kept shares to 100.
    """
    sums = panel.agg(
        F.sum(TARGET).alias("total"), *[F.sum(c).alias(k) for k, c in SYMPTOMS.items()]
    )
    total = F.col("total")
    parts = [
        F.struct(F.lit(k).alias("symptom"), F.col(k).cast("long").alias("cases"),
                 (F.lit(100.0) * F.col(k) / total).alias("pct"))
        for k in SYMPTOMS
    ]
    share_sum = sum((F.coalesce(F.lit(100.0) * F.col(k) / total, F.lit(0.0)) for k in SYMPTOMS), F.lit(0.0))
    other = F.struct(
        F.lit("other").alias("symptom"),
        F.lit(None).cast("long").alias("cases"),
        F.when(F.lit(100.0) - share_sum > 0, F.lit(100.0) - share_sum).otherwise(F.lit(0.0)).alias("pct"),
    )
    rows = sums.filter(total.isNotNull() & (total != 0)).select(F.explode(F.array(*parts, other)).alias("r"))
    kept = rows.select("r.*").filter(F.col("pct") >= MIN_SHARE)
    return kept.select(
        "symptom",
        "cases",
        F.col("pct").alias("pct_of_total"),
        (F.lit(100.0) * F.col("pct") / F.sum("pct").over(Window.partitionBy(F.lit(1)))).alias("pct_of_slices"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols`` (diagonal included),
    each over the rows where both are non-NULL; NULL for a constant side or fewer
    than two rows.  One aggregate computes all unordered pairs."""
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            aggs.append(pearson(F.col(a).cast("double"), F.col(cols[j]).cast("double")).alias(f"c_{i}_{j}"))
        # The diagonal is 1 whenever the column is not constant over >= 2 rows.
        x = F.col(a).cast("double")
        aggs.append(pearson(x, x).alias(f"d_{i}"))
    one = df.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                v = F.when(F.col(f"d_{i}").isNotNull(), F.lit(1.0))
            else:
                v = F.col(f"c_{min(i, j)}_{max(i, j)}")
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), v.alias("corr")))
    return one.select(F.inline(F.array(*cells)))


def complete_correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Correlation matrix over rows where every column is non-NULL.

    Pass one computes means and variances of the assembled vectors
    (``Summarizer``, numerically stable); pass two is MLlib's distributed
    Gramian (``Correlation.corr``) on the mean-centred vectors.  Only the
    d x d result (d = number of columns) reaches the driver.  Constant columns
    and fewer than two rows give NULL.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation, Summarizer

    cols = list(cols)
    spark = df.sparkSession
    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(df.select(*[F.col(c).cast("double") for c in cols]))
    stats = vec.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("s")).first()["s"]
    n = int(stats["count"])
    means = stats["mean"].toArray() if n else [0.0] * len(cols)
    var = stats["variance"].toArray() if n > 1 else [0.0] * len(cols)
    ok = [n >= 2 and v > 0 and math.isfinite(v) for v in var]
    if n >= 2:
        centred = vec.select(array_to_vector(F.array(*[F.col(c) - F.lit(float(m)) for c, m in zip(cols, means)])).alias("_c"))
        corr = Correlation.corr(centred, "_c", "pearson").first()[0].toArray()
    else:
        corr = None
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if not (ok[i] and ok[j]):
                v = None
            elif i == j:
                v = 1.0
            else:
                v = float(corr[i][j])
                v = v if math.isfinite(v) else None
            rows.append((a, b, v))
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


def climate_correlation(panel: DataFrame) -> DataFrame:
    """4 x 4 correlation matrix of cases and the three weather measures."""
    return correlation_matrix(panel, CLIMATE)


def lagged_correlation(panel: DataFrame, lags: Sequence[int] = EXPLORE_LAGS) -> DataFrame:
    """12 x 12 matrix of cases, weather and their lags 3 and 4 (per municipality),
    over rows where all 12 values are present."""
    lagged = lag_columns(cols=CLIMATE, lags=lags)
    names = CLIMATE + list(lagged)
    wide = panel.select(*CLIMATE, *[e.alias(n) for n, e in lagged.items()]).na.drop(how="any")
    # Both passes of the matrix read the same 12 columns: write them once.
    return complete_correlation_matrix(materialize(wide, "lagged_rows"), names)


def monthly_box_stats(panel: DataFrame, value: str = TARGET) -> DataFrame:
    """Box-plot statistics per calendar month: exact linear-interpolated quartiles,
    whiskers at the furthest values within 1.5 IQR (never inside the box), counts."""
    vals = panel.select(F.month(PERIOD).alias("month"), F.col(value).cast("double").alias("v")).filter("v IS NOT NULL")
    quart = vals.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    quart = quart.select(
        "month", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    ).withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    # At most 12 rows: bounded by the calendar.
    joined = vals.join(F.broadcast(quart.select("month", "q1", "q3", "_lo", "_hi")), on="month")
    whisk = joined.groupBy("month").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("_wl"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("_wh"),
    )
    out = quart.join(whisk, on="month").withColumns(
        {
            "whisker_low": F.least(F.col("_wl"), F.col("q1")),
            "whisker_high": F.greatest(F.col("_wh"), F.col("q3")),
        }
    )
    counts = joined.join(F.broadcast(out.select("month", "whisker_low", "whisker_high")), on="month").groupBy("month").agg(
        F.count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))).alias("n_outliers")
    )
    return out.join(counts, on="month").select(
        F.col("month").cast("int"), F.col("n").cast("long"), "q1", "median", "q3",
        "whisker_low", "whisker_high", F.col("n_outliers").cast("long"),
    )


def monthly_outliers(panel: DataFrame, stats: DataFrame, value: str = TARGET) -> DataFrame:
    """The panel rows outside their month's whiskers (the points drawn as outliers)."""
    rows = panel.withColumn("month", F.month(PERIOD))
    bounds = F.broadcast(stats.select("month", "whisker_low", "whisker_high"))
    v = F.col(value)
    return rows.join(bounds, on="month").filter((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).select(
        ENTITY, PERIOD, "month", value, "whisker_low", "whisker_high"
    )


def seasonality_grid(panel: DataFrame) -> DataFrame:
    """Cases as a year x month grid; a cell with no panel rows is NULL, NULL cases count 0."""
    base = panel.select(F.year(PERIOD).alias("year"), F.month(PERIOD).alias("month"),
                        F.coalesce(F.col(TARGET), F.lit(0)).alias("v"))
    grid = base.groupBy("year").pivot("month", list(range(1, 13))).agg(F.sum("v"))
    return grid.select(
        F.col("year").cast("int"), *[F.col(str(m)).cast("long").alias(f"m{m:02d}") for m in range(1, 13)]
    )


def approx_monthly_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of cases per calendar month (rank error <= n / accuracy),
    with exact counts; a fixed-size sketch per month instead of all values."""
    vals = panel.select(F.month(PERIOD).alias("month"), F.col(TARGET).cast("double").alias("v")).filter("v IS NOT NULL")
    q = vals.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(F.col("month").cast("int"), F.col("n").cast("long"),
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_entities_per_month(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ distinct municipalities per month."""
    return valid.groupBy(PERIOD).agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.approx_count_distinct(ENTITY, rsd).cast("long").alias("n_municipios"),
    )


def top_entities_by_cases(panel: DataFrame, k: int = 20) -> DataFrame:
    """The k municipalities with most cases (NULL as 0), ties by lower code.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on the driver
    side of the exchange, so only k rows per partition move.
    """
    totals = panel.groupBy(ENTITY).agg(
        F.coalesce(F.sum(TARGET), F.lit(0)).cast("long").alias("total_cases"),
        F.count(F.lit(1)).cast("long").alias("n_periods"),
    )
    top = totals.orderBy(F.desc("total_cases"), F.asc(ENTITY)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_cases"), F.asc(ENTITY))).cast("int")
    return top.select(rank.alias("rank"), ENTITY, "total_cases", "n_periods")


def entity_seasonal_profile(panel: DataFrame) -> DataFrame:
    """Mean cases per municipality and calendar month, flagging the peak month(s)."""
    prof = (
        panel.filter(F.col(TARGET).isNotNull())
        .groupBy(ENTITY, F.month(PERIOD).alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.col(TARGET).cast("double")).alias("mean_cases"))
    )
    peak = F.max("mean_cases").over(Window.partitionBy(ENTITY))
    return prof.select(ENTITY, F.col("month").cast("int"), "n", "mean_cases", (F.col("mean_cases") == peak).alias("is_peak"))


def panel_gaps(panel: DataFrame) -> DataFrame:
    """Municipalities with missing months between their first and last period."""
    g = panel.groupBy(ENTITY).agg(
        F.min(PERIOD).alias("first_period"),
        F.max(PERIOD).alias("last_period"),
        F.count(F.lit(1)).cast("long").alias("n_periods"),
    )
    span = (F.year("last_period") * 12 + F.month("last_period")) - (F.year("first_period") * 12 + F.month("first_period")) + 1
    return g.withColumn("n_missing", (span - F.col("n_periods")).cast("long")).filter("n_missing > 0")

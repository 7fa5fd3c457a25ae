"""Audits and rankings of cross-validation logs (one row per candidate and fold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def candidate_scores(trials: DataFrame) -> DataFrame:
    """Per (run, candidate): distinct folds, mean and population spread of the fold
    R^2 (NULL when any logged fold failed) and its parameters."""
    d = trials.distinct()
    r2 = F.col("r2")
    failed = F.count_if(r2.isNull()) > 0
    # Added up in order of size, equal fold scores give equal means in whatever order they arrive.
    total = F.aggregate(F.array_sort(F.collect_list(r2)), F.lit(0.0), lambda s, x: s + x)
    return d.groupBy("run_id", "candidate_no").agg(
        F.count_distinct("fold_no").cast("long").alias("n_folds"),
        F.when(~failed, total / F.count(r2)).alias("mean_r2"),
        F.when(~failed, F.stddev_pop(r2)).alias("std_r2"),
        F.min_by("params", "fold_no").alias("params"),
    )


def _ranked(scores: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy(F.desc("mean_r2"), F.asc("candidate_no"))
    scored = scores.filter(F.col("mean_r2").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return scored


def candidate_ranking(trials: DataFrame) -> DataFrame:
    """Every candidate with its fold statistics and rank (NULL when unscored)."""
    scores = candidate_scores(trials)
    ranks = _ranked(scores).select("run_id", "candidate_no", "rank")
    return scores.join(ranks, on=["run_id", "candidate_no"], how="left").select(
        "run_id", "candidate_no", "n_folds", "mean_r2", "std_r2", "rank"
    )


def best_candidate(trials: DataFrame) -> DataFrame:
    """Per run, the candidate with the highest mean fold R^2 (earliest on ties)."""
    best = _ranked(candidate_scores(trials)).filter("rank = 1")
    return best.select("run_id", "candidate_no", "mean_r2", "n_folds", "params")


def trial_log_audit(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run in the log: distinct and repeated rows, failed fits, candidates,
    candidates with fewer folds than the run's most complete one, and whether the
    run crashed (no finish time, or no run record)."""
    raw = trials.groupBy("run_id").agg(F.count(F.lit(1)).alias("_raw"))
    d = trials.distinct()
    per_cand = d.groupBy("run_id", "candidate_no").agg(F.count_distinct("fold_no").alias("_folds"))
    cand = per_cand.withColumn("_max", F.max("_folds").over(Window.partitionBy("run_id"))).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_candidates"),
        F.count_if(F.col("_folds") < F.col("_max")).cast("long").alias("n_incomplete"),
    )
    rows = d.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("r2").isNull()).cast("long").alias("n_failed"),
    )
    status = runs.select("run_id", F.col("finished_at").isNotNull().alias("_finished"))
    out = rows.join(raw, on="run_id").join(cand, on="run_id").join(status, on="run_id", how="left")
    return out.select(
        "run_id",
        "n_rows",
        (F.col("_raw") - F.col("n_rows")).cast("long").alias("n_repeated"),
        "n_failed",
        "n_candidates",
        "n_incomplete",
        (~F.coalesce(F.col("_finished"), F.lit(False))).alias("crashed"),
    )


#: Settings of a planned search, in grid order, with their types.
SEARCH_SETTINGS = {
    "n_estimators": "int",
    "max_depth": "int",
    "min_samples_leaf": "int",
    "max_features": "string",
    "learning_rate": "double",
    "subsample": "double",
}


def draw_candidates(searches: DataFrame) -> DataFrame:
    """The ``n_iter`` candidates of every search: grid points in the order of the MD5 of ``seed:grid_no``.

    Grid points are numbered with the last setting changing fastest.  A missing list leaves NULL as
    the only choice.  Raising ``n_iter`` only appends candidates.
    """
    choices = {
        name: F.when(F.size(name) > 0, F.array_distinct(name)).otherwise(F.array(F.lit(None).cast(kind)))
        for name, kind in SEARCH_SETTINGS.items()
    }
    grids = searches.select("search_id", "n_iter", "seed", *[c.alias(name) for name, c in choices.items()])
    params, stride = [], F.lit(1).cast("long")
    for name in reversed(SEARCH_SETTINGS):
        place = (F.floor(F.col("grid_no") / stride) % F.size(name)).cast("int")
        params.insert(0, F.get(name, place).alias(name))
        stride = stride * F.size(name)
    points = grids.withColumn("grid_no", F.explode(F.sequence(F.lit(0).cast("long"), stride - 1)))
    drawn = F.md5(F.concat_ws(":", F.col("seed").cast("string"), F.col("grid_no").cast("string")).cast("binary"))
    number = F.row_number().over(Window.partitionBy("search_id").orderBy(drawn, "grid_no")) - 1
    numbered = points.withColumn("candidate_no", number.cast("int")).filter(F.col("candidate_no") < F.col("n_iter"))
    return numbered.select("search_id", "candidate_no", "grid_no", F.struct(*params).alias("params"))

"""Random search with expanding, time-ordered folds that a stopped run can go on with.

Candidates are distinct points of a parameter grid drawn with a seed.  Each is fitted on every
fold of the training rows in their (municipality, period) order - fold i trains on all rows
before its test block, never on later ones - and scored by unclipped R^2.  All fits read the
same binned table, and as many run at once as the cluster has room for.  Every finished fit is
written to the search's log; a search that finds a log fits only what is missing there.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from panelcast.models.estimators import BinnedTable, fold_r2, free_jobs
from panelcast.session import new_work_dir

# Search spaces: setting -> values, in the order they are listed for users.
FOREST_GRID = {
    "n_estimators": [100, 200, 300, 500],
    "max_depth": [10, 20, 30, None],
    "min_samples_split": [2, 5, 10, 15],
    "min_samples_leaf": [1, 2, 4, 6],
    "max_features": ["sqrt", "log2", None],
    "max_samples": [0.7, 0.8, 0.9, None],
}
BOOSTING_GRID = {
    "n_estimators": [500, 1000, 2000],
    "learning_rate": [0.005, 0.01, 0.02],
    "max_depth": [3, 5, 7, 9],
    "subsample": [0.6, 0.8, 1.0],
    "colsample_bytree": [0.6, 0.8, 1.0],
    "min_child_weight": [1, 3, 5],
}
COMPARISON_FOREST_GRID = {
    "n_estimators": [200, 500],
    "max_depth": [10, None],
    "min_samples_leaf": [1, 2],
    "max_features": ["sqrt", None],
}
COMPARISON_BOOSTING_GRID = {
    "n_estimators": [500, 1000],
    "learning_rate": [0.01, 0.02],
    "max_depth": [5, 7],
    "subsample": [0.8, 1.0],
    "colsample_bytree": [0.8, 1.0],
    "min_child_weight": [1, 3],
}


def sample_candidates(grid: Mapping[str, Sequence], n_iter: int, seed: int = 42) -> list[dict]:
    """``n_iter`` distinct grid points, chosen by a seeded hash of their index
    (the whole grid when it has fewer points)."""
    names = list(grid)
    points = [dict(zip(names, values)) for values in itertools.product(*(grid[n] for n in names))]

    def rank(i: int) -> str:
        return hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()

    order = sorted(range(len(points)), key=rank)
    return [points[i] for i in order[:n_iter]]


def fold_bounds(n: int, k: int) -> list[tuple[int, int, int]]:
    """(fold, train end, test end) for k expanding folds over n ordered rows."""
    t = n // (k + 1)
    return [(i, n - (k - i) * t, n - (k - i - 1) * t) for i in range(k)]


SCORES = "candidate_no int, fold int, n_train bigint, n_test bigint, r2 double"


def read_log(table: BinnedTable, log_dir: str) -> DataFrame:
    """The fits that a search has finished; a fit that was stopped while it was written is not among them."""
    return table.rows.sparkSession.read.schema(SCORES).option("recursiveFileLookup", "true").parquet(log_dir)


def cross_validate(table: BinnedTable, family: str, candidates: Sequence[Mapping], k: int, log_dir: str | None = None) -> DataFrame:
    """One row per (candidate, fold): train and test sizes and unclipped R^2.

    ``log_dir`` belongs to one search: one table, family, list of candidates and number of folds.
    """
    spark = table.rows.sparkSession
    log_dir = log_dir or new_work_dir(spark, f"{family}-search")
    spark.createDataFrame([], SCORES).write.mode("append").parquet(f"{log_dir}/start")
    done = {(r["candidate_no"], r["fold"]) for r in read_log(table, log_dir).collect()}
    waiting = [(c, *bounds) for c in range(len(candidates)) for bounds in fold_bounds(table.n_train, k) if (c, bounds[0]) not in done]

    def run(job: tuple[int, int, int, int]) -> None:
        candidate, fold, train_end, test_end = job
        r2 = fold_r2(family, table, candidates[candidate], train_end, test_end)
        row = (candidate, fold, train_end, test_end - train_end, r2)
        spark.createDataFrame([row], SCORES).coalesce(1).write.mode("append").parquet(f"{log_dir}/{candidate}-{fold}")

    pool = ThreadPoolExecutor(free_jobs(table.rows, table.n_train))
    try:
        for finished in [pool.submit(run, job) for job in waiting]:
            finished.result()
    finally:
        pool.shutdown(cancel_futures=True)
    return read_log(table, log_dir).distinct()


def best_of(scores: DataFrame) -> tuple[int, float | None]:
    """Highest mean fold R^2; the earliest candidate wins exact ties, one without a score never does."""
    folds = defaultdict(list)
    for r in scores.collect():  # one row per fit
        folds[r["candidate_no"]].append(r["r2"])
    means = {c: math.fsum(r2) / len(r2) for c, r2 in folds.items() if None not in r2}
    if not means:
        return 0, None
    best = max(means, key=lambda c: (means[c], -c))
    return best, means[best]

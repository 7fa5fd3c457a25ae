"""Percentile bootstrap of group means, one pass over each group.

Every resample re-weights the rows with Poisson(1) counts, the distributed stand-in for
drawing n rows with replacement.  A row's counts follow from its hash alone, so the band
does not depend on how rows are ordered or partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 1024
POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
#: Poisson(1) count for each value of 16 random bits.
COUNTS = np.searchsorted(POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16), side="right").astype(float)


def poisson_weights(row_hashes: np.ndarray, n_boot: int) -> np.ndarray:
    """Rows x resamples of Poisson(1) counts, from the SplitMix64 sequence that each row hash starts.

    Every 64-bit number of the sequence serves four resamples.
    """
    with np.errstate(over="ignore"):
        steps = np.arange(1, -(-n_boot // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        z = row_hashes.astype(np.uint64)[:, None] + steps
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(31)
    return COUNTS[z.view(np.uint16)[:, :n_boot]]


def _bands(keys: Sequence[str], values: Sequence[str], n_boot: int, level: float) -> Callable:
    shares = [50 * (1 - level), 50 * (1 + level)]

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn, sums = np.zeros(n_boot), np.zeros((len(values), n_boot))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                weights = poisson_weights(part["_hash"].to_numpy(), n_boot)
                drawn += weights.sum(axis=0)
                sums += np.stack([part[v].to_numpy() for v in values]) @ weights
        means = sums[:, drawn > 0] / drawn[drawn > 0]  # a resample may draw no row of a small group
        columns = {name: pa.array([k.as_py()], k.type) for name, k in zip(keys, key)}
        for name, row in zip(values, means):
            low, high = np.percentile(row, shares) if len(row) else (None, None)
            columns |= {f"{name}_low": pa.array([low], pa.float64()), f"{name}_high": pa.array([high], pa.float64())}
        yield pa.RecordBatch.from_pydict(columns)

    return run


def bootstrap_bands(
    df: DataFrame, keys: Sequence[str], row_key: Sequence[str], values: Sequence[str], n_boot: int, level: float, seed: int
) -> DataFrame:
    """``keys`` with ``<value>_low`` and ``<value>_high`` of each value's resampled group means.

    ``row_key`` tells rows of a group apart; values must not be NULL.  A group streams through its
    task in batches and only ``n_boot`` running sums are held.
    """
    rows = df.select(*keys, *[F.col(v).cast("double").alias(v) for v in values], F.xxhash64(F.lit(seed), *row_key).alias("_hash"))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema]
    fields += [f"{v}_{end} double" for v in values for end in ("low", "high")]
    return rows.groupBy(*keys).applyInArrow(_bands(keys, values, n_boot, level), ", ".join(fields))

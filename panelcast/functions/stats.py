"""Statistics expressions that behave on constant or tiny inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    Built from ``regr_*`` aggregates, which skip NULL pairs; a constant side or
    fewer than two pairs gives NULL instead of an error.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    n = F.regr_count(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / denom)

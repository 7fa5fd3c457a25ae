"""Tables for real forecasts, drawn candidates and the shared text table."""

from __future__ import annotations

import datetime
import hashlib
import itertools
import os
from panelcast.operators.trials import SEARCH_SETTINGS
from panelcast.plans import reporting
from tests.conftest import data_root


def test_candidates_follow_from_grid_and_seed(spark):
    folder = os.path.join(data_root(), "odd")
    drawn = {}
    for row in reporting.sample_candidates(spark, folder).orderBy("search_id", "candidate_no").collect():
        drawn.setdefault(row["search_id"], []).append((row["grid_no"], tuple(row["params"])))
    searches = spark.read.parquet(os.path.join(folder, "search_spaces.parquet")).collect()
    for search in searches:
        grid = list(itertools.product(*(list(dict.fromkeys(search[name] or [None])) for name in SEARCH_SETTINGS)))
        order = sorted(range(len(grid)), key=lambda i: hashlib.md5(f"{search['seed']}:{i}".encode()).hexdigest())
        expected = [(i, grid[i]) for i in order[: max(search["n_iter"], 0)]]
        assert drawn.get(search["search_id"], []) == expected

"""Exact top-k search by inner product: columnar branch and bound.

Candidates lie in blocks, one row of numbers for each dimension.  Queries are scored in groups,
on some dimensions at a time.  After each of these steps a candidate's score is bounded by what
it has plus the product of what query and candidate have left (Cauchy-Schwarz); candidates that
can no longer reach the k-th best score of any query in the group are dropped, and so later
dimensions are read for fewer of them.

Queries and candidates are dealt out as single rows into cells, one for each pair of a part of
the queries and a part of the candidates.  A task keeps the queries of its cell and lets the
candidates pass by, so its memory depends neither on the size of the table nor on the number of
cells that it gets.

All numbers are integers, so scores and ties are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import Scratch

#: Numbers in a block of candidates, in the queries of a cell, and in its candidates.
BLOCK_VALUES, QUERY_VALUES, CELL_VALUES = 1 << 19, 1 << 21, 1 << 23
#: Queries that are scored together, and dimensions between two bounds.
GROUP_ROWS, DIMENSIONS = 64, 32


def _exact(rows: np.ndarray) -> np.ndarray:
    """Doubles where every sum of products is exact in them, else Python integers."""
    high = float(np.abs(rows).max(initial=0))
    return rows if high * high * max(rows.shape[1], 1) < 2**52 else np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape)


class Best:
    """The k best candidates so far of every query of a cell; of equal scores the smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, _exact(vectors), k
        self.least = np.full(len(ids), -np.inf, self.vectors.dtype)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, self.vectors.dtype))]

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score a block of candidates."""
        rows = _exact(vectors)
        exact = object in (rows.dtype, self.vectors.dtype)
        columns = np.ascontiguousarray(rows.T)
        for start in range(0, len(self.ids), GROUP_ROWS):
            group = slice(start, start + GROUP_ROWS)
            query, place, score = self._scored(self.ids[group], self.vectors[group], self.least[group], ids, columns, bounded=not exact)
            self.found.append((query + start, ids[place], score))
        self._keep_best()

    def _scored(self, query_ids, queries, least, ids, columns, bounded: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, place in the block and score of all pairs that may be among the k best."""
        alive, score = np.arange(len(ids)), np.zeros((len(queries), len(ids)), np.result_type(queries, columns))
        bounded = bounded and bool((least > -np.inf).all())
        if bounded:
            left, rest = (columns * columns).sum(axis=0), (queries * queries).sum(axis=1)
        for at in range(0, len(columns), DIMENSIONS):
            part, asked = columns[at : at + DIMENSIONS], queries[:, at : at + DIMENSIONS]
            part = part if len(alive) == len(ids) else part[:, alive]
            score += asked @ part
            if bounded and at + DIMENSIONS < len(columns):
                left, rest = left - (part * part).sum(axis=0), rest - (asked * asked).sum(axis=1)
                most = np.outer(np.sqrt(rest) * (1 + 1e-9), np.sqrt(left)) + 1
                reach = (score + most >= least[:, None]).any(axis=0)
                if reach.mean() < 0.5:
                    alive, score, left = alive[reach], score[:, reach], left[reach]
        wanted = least
        if not bounded and len(ids) > self.k + 1:  # one more than k, as a query's own row does not count
            copies = np.unique(ids, return_counts=True)[1].max()
            place = max(0, len(ids) - self.k - int(copies))
            wanted = np.maximum(least, np.partition(score, place, axis=1)[:, place])
        query, place = np.nonzero(score >= wanted[:, None])
        other = query_ids[query] != ids[alive[place]]
        query, place = query[other], place[other]
        return query, alive[place], score[query, place]

    def _keep_best(self) -> None:
        query, ids, score = map(np.concatenate, zip(*self.found))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        best = rank < self.k
        self.found = [(query[best], ids[best], score[best])]

    def rows(self) -> pa.RecordBatch:
        query, ids, score = self.found[0]
        held = pa.array([max(-(2**63), min(2**63 - 1, int(s))) for s in score], pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(ids), held], ["query_id", "vec_id", "score"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int, bool], np.ndarray, np.ndarray]]:
    """Consecutive rows of one cell, width and role: that key, their ids and their vectors."""
    for batch in batches:
        keys = np.stack([batch[c].cast(pa.int64()).to_numpy() for c in ("cell", "width", "offered")], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)] if len(keys) else [0]
        for start, end in zip(starts, starts[1:]):
            cell, width, offered = map(int, keys[start])
            vectors = batch["vector"].slice(start, end - start).flatten().to_numpy().reshape(end - start, width)
            yield (cell, width, bool(offered)), batch["vec_id"].slice(start, end - start).to_numpy(), vectors


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int, bool], np.ndarray, np.ndarray]]:
    """As :func:`_runs`: all queries of a cell and width at once, and their candidates in blocks."""
    key, waiting, size = None, [], 0

    def joined():
        return key, np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting])

    for here, ids, vectors in _runs(batches):
        if waiting and (here != key or key[2] and size >= BLOCK_VALUES):
            yield joined()
            waiting, size = [], 0
        key = here
        waiting.append((ids, vectors))
        size += vectors.size
    if waiting:
        yield joined()


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, place = None, None
        for (cell, width, offered), ids, vectors in _blocks(batches):
            if not offered:
                if best is not None:
                    yield best.rows()
                best, place = Best(ids, vectors, k), (cell, width)
            elif place == (cell, width):
                best.meet(ids, vectors)
        if best is not None:
            yield best.rows()

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's k best other vectors.

    A component x counts as floor(scale * x); the score is the integer inner product, ties go to the
    smaller id, and a score beyond the range of a long is held at its end.  Vectors that are null or
    hold a null or non-finite component, and rows without an id, take no part; vectors of unlike
    length never meet, and empty ones score 0 with each other.  Repeated ids are one candidate for each distinct vector.
    """
    spark = vectors.sparkSession
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    rows = usable.select("vec_id", scaled.alias("vector"), is_query.alias("is_query"), F.size("embedding").alias("width")).distinct()
    rows = Scratch(spark, "vectors").keep(rows)
    values = F.greatest("width", F.lit(1))
    total, asked = rows.agg(F.sum(values), F.sum(F.when(F.col("is_query"), values))).first()
    groups = max(1, math.ceil((asked or 0) / QUERY_VALUES))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, math.ceil((total or 0) / CELL_VALUES), min(math.ceil(tasks / groups), (total or 0) // BLOCK_VALUES))

    def dealt(table: DataFrame, own: int, others: int, cell: Column, offered: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias("part")
        table = table.select("width", F.lit(offered).alias("offered"), "vec_id", "vector", part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))
        return table.select(cell.cast("int").alias("cell"), "width", "offered", "vec_id", "vector")

    queries = dealt(rows.filter("is_query"), groups, parts, F.col("other") * groups + F.col("part"), False)
    candidates = dealt(rows, parts, groups, F.col("part") * groups + F.col("other"), True)
    cells = queries.union(candidates).repartitionById(groups * parts, F.col("cell")).sortWithinPartitions("cell", "width", "offered")
    found = cells.mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

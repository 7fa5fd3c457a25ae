"""SimHash near-duplicates: fingerprints joined by walking their binary trie against itself.

A text's 64-bit fingerprint holds the majority of its word shingles' hash bits, so
near copies differ in few bits.  The distinct fingerprints form a binary trie.  Two
nodes of one depth are visited together; the bits in which their prefixes differ are
added up, and a pair is left as soon as they exceed the allowed distance, with all
the fingerprints below it.

Spark cuts the trie at a depth that leaves some thousands of fingerprints below each
node and deals out the pairs of such nodes.  Each task returns stars that tie its
linked fingerprints together, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.components import connected_components
from panelcast.llm.text import free_name
from panelcast.session import Scratch

BITS = 64
HASH_SEED = 42
#: Fingerprints below one node of the cut, about; a fuller node is dealt out in parts.
NODE_SIZE = 1 << 14
#: Node pairs that a task holds at once.
FRONTIER = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority of the bits of the shingles' XXH64 hashes, repeats included; 0 without words."""
    words = (text or b"").lower().split()  # of bytes: A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[shingle_words - 1 :] or [len(joined)]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), 1 << 16):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:], ends[at : at + (1 << 16)])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.int64)[0])


def fingerprints(texts: str, shingle_words: int):
    """Column with the fingerprint of the text column ``texts`` as a signed long."""

    @F.arrow_udf(T.LongType())
    def of(values: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in values.cast(pa.binary()).to_pylist()], pa.int64())

    return of(texts)


def _tie(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (the lowest index of each node's component) after adding the edges (a, b)."""
    while True:
        roots = label[a], label[b]
        apart = roots[0] != roots[1]
        if not apart.any():
            return label
        low, high = np.minimum(*roots)[apart], np.maximum(*roots)[apart]
        label = label.copy()
        np.minimum.at(label, high, low)
        while not np.array_equal(label, label[label]):
            label = label[label]


def trie_links(left: np.ndarray, right: np.ndarray | None, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars over the fingerprints linked between ``left`` and ``right`` (or within ``left``).

    Both are sorted distinct unsigned fingerprints.  Trie nodes are ranges of them.  The walk
    runs once for each distance up to the largest, and passes over pairs of nodes whose
    fingerprints the shorter distances have already tied into one component.
    """
    same = right is None
    right = left if same else right
    values = left if same else np.concatenate([left, right])
    shift = 0 if same else len(left)
    ones = [[np.concatenate([[0], np.cumsum((v >> np.uint64(BITS - 1 - d)) & np.uint64(1), dtype=np.int32)], dtype=np.int32) for d in range(BITS)] for v in (left, right)]
    label = np.arange(len(values))
    for allowed in range(max_distance + 1):
        if same and not allowed:
            continue
        changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        stack = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]], np.int32))]
        while stack:
            depth, pairs = stack.pop()
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            a0, a1, b0, b1, bits = pairs
            single = (a1 - a0 == 1) & (b1 - b0 == 1)
            x, y = a0[single], b0[single]
            near = np.bitwise_count(left[x] ^ right[y]) <= allowed
            found.append((x[near], y[near] + shift))
            one = (label[a0] == label[b0 + shift]) & (changes[a0] == changes[a1 - 1]) & (changes[b0 + shift] == changes[b1 - 1 + shift])
            a0, a1, b0, b1, bits = pairs[:, ~single & ~one]
            if not len(a0):
                continue
            am = a1 - (ones[0][depth][a1] - ones[0][depth][a0])
            bm = b1 - (ones[1][depth][b1] - ones[1][depth][b0])
            crossed = ~((a0 == b0) & (a1 == b1)) if same else np.ones(len(a0), bool)
            below = np.concatenate(
                [
                    np.stack([a0, am, b0, bm, bits]),
                    np.stack([am, a1, bm, b1, bits]),
                    np.stack([a0, am, bm, b1, bits + 1]),
                    np.stack([am, a1, b0, bm, bits + 1])[:, crossed],
                ],
                axis=1,
            )
            below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= allowed)]
            if below.shape[1]:
                stack.append((depth + 1, below))
        a, b = (np.concatenate(side) for side in zip(*found))
        label = _tie(label, a, b)
    tied = label != np.arange(len(values))
    return values[tied], values[label[tied]]


def _link_nodes(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same in zip(batch["left"], batch["right"], batch["same"].to_pylist()):
                a, b = (np.sort(side.values.to_numpy().view(np.uint64)) for side in (left, right))
                u, v = trie_links(a, None if same else b, max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    return run


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``u``, ``v`` that connect all fingerprints ``fp`` within ``max_distance`` bits of each other."""
    spark = distinct.sparkSession
    depth = max(0, math.ceil(math.log2(max(1, distinct.count()) / NODE_SIZE)))
    node = F.shiftrightunsigned("fp", BITS - depth) if depth else F.lit(0).cast("long")
    placed = distinct.select("fp", node.alias("node"))
    parts = placed.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / F.lit(4 * NODE_SIZE)).alias("parts"))
    packed = (
        placed.join(parts, "node")
        .groupBy("node", F.pmod(F.xxhash64("fp"), "parts").alias("part"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    packed = Scratch(spark, "trie_nodes").keep(packed)
    flips = [sum(1 << b for b in bits) for k in range(max_distance + 1) for bits in combinations(range(depth), k)]
    left = packed.select(F.col("node").alias("from"), F.col("part").alias("from_part"), F.col("fps").alias("left"), F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    left = left.withColumn("node", F.col("from").bitwiseXOR(F.col("flip").cast("long"))).filter("from <= node")
    pairs = left.join(packed, "node").filter("from < node OR from_part <= part")
    same = (F.col("from") == F.col("node")) & (F.col("from_part") == F.col("part"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.select("left", F.when(~same, F.col("fps")).otherwise(F.array().cast("array<bigint>")).alias("right"), same.alias("same")).repartition(tasks)
    return dealt.mapInArrow(_link_nodes(max_distance), "u bigint, v bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id that can be reached over fingerprints at most
    ``max_distance`` bits apart.  Null and empty texts have fingerprint zero and are linked like
    any other; repeated rows are repeated in the result; rows with a null id get their group's
    smallest id (null if it has none).
    """
    named = _groups(docs.select("doc_id", fingerprints("text", shingle_words).alias("fp")), max_distance)
    return named.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """``prints`` (with doc_id and fp) with ``root``, the name of each row's group, and its ``component_id``."""
    scratch = Scratch(prints.sparkSession, "fingerprints")
    prints = scratch.keep(prints)
    copies = scratch.keep(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(linked_fingerprints(copies.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    grouped = copies.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(ids, "root").select("fp", "root", "component_id"), "fp")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of ``docs`` for every near-duplicate group: that with the smallest id.

    Where an id has several texts, each is judged by itself, so an id can stay more than once.
    Rows with a null id cannot be named by a group and all stay.
    """
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    prints = docs.filter("doc_id IS NOT NULL").select("doc_id", digest.alias("digest"), fingerprints("text", shingle_words).alias("fp"))
    first = _groups(prints, max_distance).groupBy("root").agg(F.min(F.struct("doc_id", "digest")).alias("first")).select("first.*")
    name = free_name(docs, "digest")
    first = first.withColumnRenamed("digest", name)
    kept = docs.withColumn(name, digest).join(first, ["doc_id", name], "left_semi").dropDuplicates(["doc_id", name])
    return kept.select(docs.columns).unionByName(docs.filter(F.col("doc_id").isNull()))

"""The trie of conversation prefixes: what conversations share, and what sharing it would save.

Every distinct sequence of first turns is a node.  Conversations are sorted by their turns, so
the members of a node stand next to each other, and a shard of the sorted rows holds all of
nearly every node.  Only a node on the path of a splitter, the row at which a shard begins, can
reach over several shards.  These nodes are the skeleton:

1. The splitters are taken, and the trie of their paths is sent to every task.
2. Each shard finishes its own nodes in one walk, and adds up its part of skeleton nodes.
3. The parts are reduced to one row per skeleton node and passed up the skeleton.

Equal conversations are split by their ids, so one that is repeated endlessly fills many shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.text import WORD
from panelcast.session import materialize

#: Bytes of a turn in a path: 16 of its digest and 4 for its number of words.
TURN = 20
ROOT = b""
#: Conversations in a shard, about.
SHARD_ROWS = 50_000
#: Ids that are handed on in one row.
IDS = 100_000


def turn_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of every conversation in order, each as a digest with its number of words.

    A missing turn number comes first, equal ones go by role and text (by digest where 64 characters
    are the same); missing roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0")
    ordered = turns.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("head"), F.concat(digest, words).alias("at"))
    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "head", "at")))
    return ordered.groupBy("conv_id").agg(F.transform(rows, lambda r: r["at"]).alias("turns"))


def branched(turns: DataFrame, every: int = 20, heads: int = 4) -> DataFrame:
    """(conv_id, path) after conversations took over the beginning of another.

    Conversation c begins with the first h turns of conversation c - c % ``every`` and goes on with its
    own after the first h, where h is the CRC-32 of c modulo ``heads``.
    """
    own = turn_paths(turns)
    shared = (F.crc32(F.col("conv_id").cast("string")) % heads).cast("int")
    first = own.filter(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("_from"), F.slice("turns", 1, heads - 1).alias("_head"))
    joined = own.withColumns({"_from": F.col("conv_id") - F.col("conv_id") % every, "_h": shared}).join(first, "_from", "left")
    head = F.when(F.col("_head").isNotNull(), F.slice("_head", 1, F.col("_h"))).otherwise(F.array().cast("array<string>"))
    rest = F.slice("turns", F.col("_h") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return joined.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.concat(head, rest), "")).alias("path"))


def _below(node: bytes, turn: bytes) -> bytes:
    """The name of a node's child: 16 bytes, however deep it is."""
    return hashlib.sha256(node + turn).digest()[:16]


def skeleton(paths: list[bytes]) -> dict[bytes, tuple[bytes | None, int, int]]:
    """All nodes on the given paths: name to parent, depth and words of the last turn."""
    nodes: dict[bytes, tuple[bytes | None, int, int]] = {ROOT: (None, 0, 0)}
    for path in paths:
        node = ROOT
        for at in range(0, len(path), TURN):
            turn = path[at : at + TURN]
            parent, node = node, _below(node, turn)
            nodes[node] = parent, at // TURN + 1, int.from_bytes(turn[16:])
    return nodes


@dataclass
class Node:
    """A node that the walk is still below; ``name`` is set if it is on the skeleton."""

    depth: int
    words: int
    name: bytes | None
    conv_id: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None
    below: list[list] = field(default_factory=list)

    def end(self, conv_id: int) -> None:
        self.ends.append(conv_id)
        self.join(conv_id, 1)

    def join(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs


FIELDS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [T.StructField("ends_sha256", T.StringType()), T.StructField("node", T.BinaryType()), T.StructField("parent", T.BinaryType())]
    + [T.StructField("ids", T.StringType()), T.StructField("place", T.LongType())]
)
RESULT = FIELDS.names[:8]


def _joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def _walk(rows: Iterator[tuple[int, int, bytes]], known: dict) -> Iterator[list]:
    """Finished nodes, and parts of skeleton nodes, of rows sorted by shard, path and conversation."""
    open_nodes: list[Node] = []
    path, shard = b"", None

    def part(node: Node, last: bool) -> list:
        ids, node.ends = _joined(node.ends), []
        sums = [node.conv_id, node.depth, None, node.convs, node.children, node.leaves, node.saved] if last else [None, node.depth, None, 0, 0, 0, 0]
        return [*sums, None, node.name, None, ids or None, shard]

    def close(depth: int) -> Iterator[list]:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            parent = open_nodes[-1] if open_nodes else None
            if node.name is not None:
                yield part(node, True)
                continue
            leaves = node.leaves or 1
            saved = node.saved + (node.convs - 1) * node.words
            for row in node.below:
                row[2] = node.conv_id
                yield row
            digest = hashlib.sha256(_joined(node.ends).encode()).hexdigest()
            row = [node.conv_id, node.depth, None, node.convs, node.children, leaves, saved, digest, None, parent.name, None, None]
            parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved
            if parent.name is None:
                parent.below.append(row)
                parent.join(node.conv_id, node.convs)
            else:
                parent.join(node.conv_id, node.convs)
                yield row

    for now, conv_id, turns in rows:
        if now != shard:
            yield from close(0)
            path, shard, open_nodes[:] = b"", now, [Node(0, 0, ROOT)]
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared : shared + TURN] == turns[shared : shared + TURN]:
            shared += TURN
        yield from close(shared // TURN + 1)
        for at in range(shared, len(turns), TURN):
            turn, above = turns[at : at + TURN], open_nodes[-1].name
            name = None if above is None else _below(above, turn)
            open_nodes.append(Node(at // TURN + 1, int.from_bytes(turn[16:]), name if name in known else None))
        path, node = turns, open_nodes[-1]
        node.end(conv_id)
        if node.name is not None and len(node.ends) >= IDS:
            yield part(node, False)
    yield from close(0)


def _shards(batches: Iterator[pa.RecordBatch], known: dict) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    types = [{"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.dataType.simpleString()] for f in FIELDS]
    waiting: list[list] = []
    size = 0
    for row in _walk(rows, known):
        waiting.append(row)
        size += 100 + len(row[10] or "")
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], FIELDS.names)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), types)], FIELDS.names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every node's ids, which come sorted and in several rows."""
    node, digest = None, None

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if digest is None or name != node:
                if digest is not None:
                    yield told()
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if digest is not None:
        yield told()


def _passed_up(parts: list, known: dict, digests: dict[bytes, str]) -> list[tuple]:
    """Skeleton nodes with the sums of all that lies below them, deepest first."""
    nodes = {r["node"]: Node(r["depth"], known[r["node"]][2], r["node"], r["conv_id"], r["n"], r["children"], r["leaves"], r["saved"]) for r in parts}
    order = sorted(nodes.values(), key=lambda n: -n.depth)
    for node in order:
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.words
        if node.name != ROOT:
            parent = nodes[known[node.name][0]]
            parent.join(node.conv_id, node.convs)
            parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + node.leaves, parent.saved + node.saved
    nothing = hashlib.sha256().hexdigest()
    above = {n.name: nodes[known[n.name][0]].conv_id if n.depth else None for n in order}
    return [(n.conv_id, n.depth, above[n.name], n.convs, n.children, n.leaves, n.saved, digests.get(n.name, nothing), n.name) for n in order]


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie over (conv_id, path): its smallest member, depth and parent's smallest member,
    its members, children and leaves, the words saved if every shared turn were kept once, and a digest of the ids that end there.

    Conversation ids are unique.  An empty table gives no nodes.  A conversation's path (20 bytes a
    turn) fits a task, and as many paths as there are shards fit the driver.
    """
    spark = paths.sparkSession
    paths = materialize(paths, "paths")
    shards = 1 + paths.count() // SHARD_ROWS
    shards = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = paths.repartitionByRange(shards, "path", "conv_id").groupBy(F.spark_partition_id())
    starts = ranged.agg(F.min(F.struct("path", "conv_id")).alias("at")).select("at.*").collect()  # one row per shard
    splitters = sorted((bytes(r["path"]), r["conv_id"]) for r in starts)[1:]
    known = skeleton([path for path, _ in splitters])

    @F.arrow_udf(T.LongType())
    def shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, at) for at in zip(path.to_pylist(), conv_id.to_pylist())], pa.int64())

    dealt = paths.select(shard("path", "conv_id").alias("shard"), "conv_id", "path").repartition(shards, "shard")
    walked = materialize(dealt.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(partial(_shards, known=known), FIELDS), "trie")

    parts = walked.filter("node IS NOT NULL")
    ends = parts.filter("ids IS NOT NULL").select("node", "place", "ids", F.split_part("ids", F.lit(","), F.lit(1)).cast("long").alias("first"))
    hashed = ends.repartition("node").sortWithinPartitions("node", "place", "first").select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")
    sums = parts.groupBy("node").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n"),
        F.sum("n_children").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"),
    )
    digests = {bytes(r["node"]): r["ends_sha256"] for r in hashed.collect()}  # skeleton nodes only
    rows = _passed_up([r.asDict() | {"node": bytes(r["node"])} for r in sums.collect()], known, digests)
    top = spark.createDataFrame(rows, T.StructType([*FIELDS[:8], FIELDS["node"]]))

    finished = walked.filter("node IS NULL")
    above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    attached = finished.join(F.broadcast(above), "parent", "left").withColumn("parent_conv_id", F.coalesce("_above", "parent_conv_id"))
    return attached.select(RESULT).unionByName(top.select(RESULT))

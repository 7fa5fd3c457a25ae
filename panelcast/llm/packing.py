"""Packing documents into as few training sequences as possible.

Lengths are whole numbers up to the size of a sequence, so a table of how often each length
occurs says all that a packing needs, however many documents there are.  The packing is worked
out on that table:

1. Large lengths are dealt, in order of size, into a few groups of equal number, and rounded
   up to the largest of their group.
2. A linear program over these few sizes finds which configurations of a sequence use the
   fewest sequences.
3. The configurations take actual lengths, which are never above the rounded ones.
4. All that is left goes, from long to short, to the fullest sequence with room for it.

Spark then numbers the documents of each length, and looks up the place of each number.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from panelcast.llm.text import Memory, by_size, cut_words
from panelcast.operators.positions import with_positions
from panelcast.session import materialize

SEQUENCE = 4096
END_ID = 1
#: Lengths above this part of a sequence count as large.
LARGE = 1 / 6
#: Numbers of groups to try.  Rounding up costs little where large documents are many; with no groups, all go by best fit.
GROUPS = (12, 6, 0)
#: Bytes of text that are encoded at once in a task.
CHUNK_BYTES = 8 << 20
#: Documents of one length are numbered in at least so many buckets, with more for every million pieces.
BUCKETS = 64


@lru_cache(maxsize=2)
def _tokenizer(settings: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
    built = Tokenizer.from_str(settings)
    built.encode_special_tokens = True  # their names in a text are ordinary text
    return built


@lru_cache(maxsize=2)
def _memory(settings: str) -> Memory:
    return Memory(128 << 20)


def _word_ids(words: list[bytes], settings: str) -> Iterator[bytes]:
    for at in range(0, len(words), 10_000):
        part = [w.decode() for w in words[at : at + 10_000]]
        for encoded in _tokenizer(settings).encode_batch_fast(part, add_special_tokens=False):
            yield array("I", encoded.ids).tobytes()


def encode(texts: list[bytes], settings: str) -> tuple[bytes, np.ndarray]:
    """Ids of all texts in one row, each text's followed by the end id, and the end of every text.

    No token crosses white space, nor the place between a letter of ASCII and a full stop or comma
    after it, and case is folded anyway (here only where no accent can follow).  So words can be
    encoded one by one, and each worker remembers those that it has met.
    """
    chars = np.frombuffer(b"\n".join(texts), np.uint8)
    before, after = np.append(chars[:1], chars[:-1]), np.append(chars[1:], chars[-1:])
    letter = (before | 0x20) - 0x61 < 26
    folded = np.where((chars - 0x41 < 26) & (after < 0x80), chars | 0x20, chars)
    in_word = (chars != 0x20) & (chars - 0x09 > 4)
    words, starts = cut_words(folded, in_word, letter & ((chars == 0x2E) | (chars == 0x2C)))

    known = [*_memory(settings).of(words.dictionary.to_pylist(), partial(_word_ids, settings=settings)), array("I", [END_ID]).tobytes()]
    text_ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    codes = np.insert(words.indices.to_numpy(), text_ends, len(known) - 1)
    ends = np.cumsum(np.fromiter(map(len, known), np.int64, len(known))[codes]) // 4
    return b"".join(map(known.__getitem__, codes.tolist())), ends[text_ends + np.arange(len(texts))]


def _pieces(batches: Iterator[pa.RecordBatch], settings: str, size: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    for batch in batches:
        docs = iter(batch["doc_id"].to_pylist())
        for part in by_size(batch["text"], CHUNK_BYTES):
            ids, ends = encode(part.to_pylist(), settings)
            ids = memoryview(ids)
            rows, begin = [], 0
            for end in ends.tolist():
                doc = next(docs)
                for piece, at in enumerate(range(begin, end, size)):
                    to = min(at + size, end)
                    rows.append((doc, piece, at - begin, to - at, zlib.crc32(ids[4 * at : 4 * to])))
                begin = end
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def token_pieces(docs: DataFrame, settings: str, size: int = SEQUENCE) -> DataFrame:
    """Documents as token pieces: doc_id, piece, start, length and the CRC-32 of the ids.

    Only documents of more than ``size`` tokens are cut.  A missing text is an empty one, whose
    only token is the end id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(partial(_pieces, settings=settings, size=size), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _configurations(sizes: list[int], room: int) -> list[tuple[int, ...]]:
    """Every way to fill ``room`` with the given sizes, as a number of each."""
    if not sizes:
        return [()]
    return [(n, *rest) for n in range(room // sizes[0] + 1) for rest in _configurations(sizes[1:], room - n * sizes[0])]


def fewest_sequences(sizes: list[int], counts: list[int], room: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how often to use each, from the linear program's optimum rounded down."""
    if not sizes:
        return []
    ways = np.array(_configurations(sizes, room), float)
    basis = np.diag([float(room // s) for s in sizes])
    times = np.array(counts) / basis.diagonal()
    for _ in range(10_000):  # every basis on the way is a valid packing, so stopping early is safe
        worth = ways @ np.linalg.solve(basis, np.ones(len(sizes)))
        entering = ways[worth.argmax()]
        if worth.max() <= 1 + 1e-9:
            break
        share = np.linalg.solve(basis.T, entering)
        limits = np.divide(times, share, out=np.full(len(sizes), np.inf), where=share > 1e-12)
        leaving = limits.argmin()
        step = max(limits[leaving], 0.0)
        times = times - step * share
        times[leaving], basis[leaving] = step, entering
    return [(tuple(map(int, way)), int(n + 1e-9)) for way, n in zip(basis, times) if n >= 1]


@dataclass
class Run:
    """Sequences in a row, all filled alike so far."""

    first: int
    count: int
    used: int = 0


class Packing:
    """Where the n-th piece of every length goes."""

    def __init__(self, size: int):
        self.size, self.opened = size, 0
        self.placed: list[tuple[int, int, int, int, int]] = []  # length, first number, first sequence, pieces per sequence, offset
        self.numbered: dict[int, int] = defaultdict(int)
        self.open: dict[int, list[Run]] = defaultdict(list)
        self.rooms: list[int] = []

    def new(self, count: int) -> Run:
        self.opened += count
        return Run(self.opened - count, count)

    def put(self, run: Run, length: int, each: int) -> None:
        """Put ``each`` pieces of a length into every sequence of a run."""
        self.placed.append((length, self.numbered[length], run.first, each, run.used))
        self.numbered[length] += each * run.count
        run.used += each * length

    def split(self, run: Run, count: int) -> Run:
        """Take the first ``count`` sequences off a run."""
        taken = Run(run.first, count, run.used)
        run.first, run.count = run.first + count, run.count - count
        return taken

    def leave_open(self, run: Run) -> None:
        room = self.size - run.used
        if run.count and room:
            if not self.open[room]:
                insort(self.rooms, room)
            self.open[room].append(run)

    def fullest(self, length: int, wanted: int) -> Run:
        """The fullest sequences with room for a piece; new ones if there are none."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return self.new(-(-wanted // (self.size // length)))
        room = self.rooms[at]
        run = self.open[room].pop()
        if not self.open[room]:
            self.rooms.pop(at)
        return run

    def best_fit(self, length: int, count: int) -> None:
        while count:
            run = self.fullest(length, count)
            each = (self.size - run.used) // length
            full = min(run.count, count // each)
            if full:
                taken = self.split(run, full)
                self.put(taken, length, each)
                self.leave_open(taken)
                count -= full * each
            if run.count and count:
                last = self.split(run, 1)
                self.put(last, length, count)
                self.leave_open(last)
                count = 0
            self.leave_open(run)


def pack(counts: dict[int, int], size: int = SEQUENCE) -> Packing:
    """A packing of ``counts[length]`` pieces of every length into sequences of ``size``."""
    return min((_grouped(counts, size, n) for n in GROUPS), key=lambda p: p.opened)


def _grouped(counts: dict[int, int], size: int, number: int) -> Packing:
    packing, left = Packing(size), dict(counts)
    if full := left.pop(size, 0):
        packing.put(packing.new(full), size, 1)

    large = sorted((n for n in left if n > size * LARGE), reverse=True)
    total = sum(left[n] for n in large)
    bounds = [total * (i + 1) // number for i in range(number)]
    groups: list[list[list[int]]] = [[] for _ in bounds]  # [length, number of pieces], longest first
    ends = list(accumulate(left[n] for n in large))
    for length, end in zip(large, ends):
        start = end - left[length]
        for group, low, high in zip(groups, [0, *bounds], bounds):
            if (shared := min(end, high) - max(start, low)) > 0:
                group.append([length, shared])
    groups = [g for g in groups if g]

    ways = fewest_sequences([g[0][0] for g in groups], [sum(n for _, n in g) for g in groups], size)
    for way, times in ways:
        runs = [packing.new(times)]
        for group in (g for g, n in zip(groups, way) for _ in range(n)):
            filled = []
            for run in runs:
                while run.count and group:
                    length, there = group[0]
                    taken = packing.split(run, min(run.count, there))
                    packing.put(taken, length, 1)
                    left[length] -= taken.count
                    group[0][1] -= taken.count
                    if not group[0][1]:
                        group.pop(0)
                    filled.append(taken)
                if run.count:
                    filled.append(run)
            runs = filled
        for run in runs:
            packing.leave_open(run)
    for length in sorted(left, reverse=True):
        packing.best_fit(length, left[length])
    return packing


def _place(packing: Packing):
    """Column function from a length and a number to the sequence and the offset there."""
    length, number, sequence, each, offset = np.array(sorted(packing.placed), np.int64).reshape(-1, 5).T
    keys = length << 48 | number

    @F.arrow_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
        at = np.searchsorted(keys, lengths << 48 | numbers, side="right") - 1
        nth = numbers - number[at]
        found = sequence[at] + nth // each[at], offset[at] + nth % each[at] * lengths
        return pa.StructArray.from_arrays([pa.array(f) for f in found], ["sequence_id", "offset"])

    return place


def packed_sequences(docs: DataFrame, settings: str, size: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset, without gaps from 0.

    ``settings`` is the JSON text of a tokenizer.  Equal documents are packed one by one; an empty
    table gives no rows.
    """
    pieces = materialize(token_pieces(docs, settings, size), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    buckets = BUCKETS + sum(counts.values()) // 1_000_000
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    order = ["_bucket", "doc_id", "piece", "ids_crc32"]
    numbered = with_positions(dealt, order, bucket="_bucket", partition_cols=["length"], pos_col="_number")
    placed = numbered.withColumn("_at", _place(pack(counts, size))("length", "_number"))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")

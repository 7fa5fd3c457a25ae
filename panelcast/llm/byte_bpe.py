"""Byte-level BPE: texts to token ids and back, over Arrow batches.

A rank file lists byte strings in merge order.  The tokenizers library works on
characters, so every byte stands as one printable character, in the vocabulary as in the
text.  Decoding looks up each id's bytes and joins them before it reads characters, so
characters that were split over tokens come back whole.

Texts are cut in front of every single space that begins a word, where no match of the
split pattern can cross.  The same pieces come back again and again, so each worker
keeps the ids of those that it has met.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

#: Bytes that a worker's remembered pieces may take; when full it starts afresh.
REMEMBERED = 32 << 20
#: Ids that are looked up at once when decoding.
LOOKED_UP = 1 << 18


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def token_bytes(rank_file: bytes) -> dict[bytes, int]:
    """Byte string to id, from the lines ``<base64> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


@lru_cache(maxsize=4)
def tokenizer(rank_file: bytes) -> Tokenizer:
    """The library's tokenizer for a rank file: every way to split a token into two others is a merge of its rank."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
    ranks, chars = token_bytes(rank_file), byte_characters()
    shown = {token: "".join(map(chars.__getitem__, token)) for token in ranks}
    merges = sorted(
        (rank, ranks[token[:i]], ranks[token[i:]], shown[token[:i]], shown[token[i:]])
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    )
    built = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=[m[3:] for m in merges]))
    built.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return built


def pieces(text: str) -> list[str]:
    """``text`` cut in front of every space that a non-space follows."""
    first, *rest = text.split(" ")
    if all(rest) and not any(map(str.isspace, {part[0] for part in rest})):
        return [first, *rest]
    joined = [first]
    for part in rest:
        if part and not part[0].isspace():
            joined.append(part)
        else:
            joined[-1] += " " + part
    return joined


class Pieces(dict):
    """Ids, as int32 bytes, of the pieces met so far; all but a text's first piece follow a space."""

    size = 0


@lru_cache(maxsize=4)
def _memory(rank_file: bytes) -> Pieces:
    return Pieces()


def _learn(rank_file: bytes, known: Pieces, met: set[str]) -> None:
    if known.size > REMEMBERED:
        known.clear()
        known.size = 0
    new = [piece for piece in met if piece not in known]
    for at in range(0, len(new), 10_000):
        part = new[at : at + 10_000]
        encoded = tokenizer(rank_file).encode_batch_fast([" " + p for p in part], add_special_tokens=False)
        for piece, found in zip(part, encoded):
            known[piece] = ids = np.array(found.ids, np.int32).tobytes()
            known.size += getsizeof(piece) + getsizeof(ids) + 100  # and its place in the table


def encode_texts(texts: list[str | None], rank_file: bytes) -> pa.ListArray:
    """Ids of every text; a null text counts as empty."""
    known, chunks, sizes = _memory(rank_file), [], [0]
    for at in range(0, len(texts), 250):
        cut = [pieces(t or "") for t in texts[at : at + 250]]
        first = tokenizer(rank_file).encode_batch_fast([c[0] for c in cut], add_special_tokens=False)
        _learn(rank_file, known, set().union(*(c[1:] for c in cut)))
        for start, (_, *rest) in zip(first, cut):
            chunks.append(np.array(start.ids, np.int32).tobytes() + b"".join(map(known.__getitem__, rest)))
            sizes.append(len(chunks[-1]) // 4)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.frombuffer(b"".join(chunks), np.int32)))


def encode(text: str | Column, rank_file: bytes) -> Column:
    """Token ids of a text column as array<int>, without special tokens."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return encode_texts(texts.to_pylist(), rank_file)

    return ids(text)


def encode_with_offsets(text: str | Column, rank_file: bytes) -> Column:
    """Tokens as array<struct<id,start,end>>: the characters that each touches, end exclusive.

    The tokens of a split character all have that character's offsets.
    """
    token = T.StructType([T.StructField(n, T.IntegerType()) for n in ("id", "start", "end")])

    @F.arrow_udf(T.ArrayType(token))
    def tokens(texts: pa.Array) -> pa.Array:
        encoded = tokenizer(rank_file).encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)
        return pa.array([[(i, a, b) for i, (a, b) in zip(e.ids, e.offsets)] for e in encoded], pa.list_(pa.struct([(n, pa.int32()) for n in ("id", "start", "end")])))

    return tokens(text)


@lru_cache(maxsize=4)
def _table(rank_file: bytes) -> tuple[list[bytes], np.ndarray]:
    ranks = token_bytes(rank_file)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table, np.array([len(t) for t in table], np.int64)


def decode_lists(lists: pa.ListArray, rank_file: bytes) -> pa.BinaryArray:
    """The bytes of every list of ids; a null list counts as empty."""
    table, sizes = _table(rank_file)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    parts = (flat[at : at + LOOKED_UP].tolist() for at in range(0, len(flat), LOOKED_UP))
    joined = b"".join(b"".join(map(table.__getitem__, part)) for part in parts)
    ends = np.concatenate([[0], np.cumsum(sizes[flat])]) if len(flat) else np.zeros(1, np.int64)
    counts = [n or 0 for n in lists.value_lengths().to_pylist()]
    cuts = ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)].tolist()
    return pa.array([joined[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())


def decode(ids: str | Column, rank_file: bytes) -> Column:
    """The bytes that a column of ids stands for."""

    @F.arrow_udf(T.BinaryType())
    def decoded(lists: pa.Array) -> pa.Array:
        return decode_lists(lists, rank_file)

    return decoded(ids)


def encode_and_decode(text: str | Column, rank_file: bytes) -> Column:
    """struct<ids,decoded>: a text's ids and the bytes that they decode to, in one exchange with Python."""

    @F.arrow_udf(T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]))
    def both(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts.to_pylist(), rank_file)
        return pa.StructArray.from_arrays([ids, decode_lists(ids, rank_file)], ["ids", "decoded"])

    return both(text)


def decode_text(ids: str | Column, rank_file: bytes) -> Column:
    """The text that a column of ids stands for.

    Bytes are joined before they are read, so only a character whose other tokens are not in the
    list is replaced by U+FFFD.
    """

    @F.arrow_udf(T.StringType())
    def read(values: pa.Array) -> pa.Array:
        return pa.array([v.decode("utf-8", "replace") for v in values.to_pylist()], pa.string())

    return read(decode(ids, rank_file))

"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Words are runs of anything but ASCII white space; ``bytes.split()`` cuts at the same set.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def cut_words(chars: np.ndarray, in_word: np.ndarray, cut: np.ndarray | None = None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of characters that ``in_word`` marks, and where each starts in ``chars``.

    ``cut`` marks places inside words where another one is to start.
    """
    begins = in_word & ~np.concatenate([[False], in_word[:-1]])
    if cut is not None:
        begins |= in_word & cut
    offsets = np.append(np.flatnonzero(begins[in_word]), in_word.sum()).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(chars[in_word])]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words.dictionary_encode(), np.flatnonzero(begins)


class Memory:
    """What was worked out for byte strings met before.

    It is bounded by bytes, not by entries: texts without spaces have words as long as paragraphs.
    When full it starts afresh.
    """

    #: About what an entry takes besides its bytes.
    ENTRY = 150

    def __init__(self, limit: int = 64 << 20):
        self.limit, self.size, self.known = limit, 0, {}

    def of(self, keys: list[bytes], work: Callable[[list[bytes]], Iterable[bytes]]) -> list[bytes]:
        """The value of every key; ``work`` gives those of the new ones."""
        new = [k for k in keys if k not in self.known]
        made = list(work(new)) if new else []
        self.known.update(zip(new, made))
        values = list(map(self.known.__getitem__, keys))
        self.size += sum(map(len, new)) + sum(map(len, made)) + self.ENTRY * len(new)
        if self.size > self.limit:
            self.known, self.size = {}, 0
        return values


def by_size(texts: pa.Array, size: int) -> list[pa.Array]:
    """``texts`` in slices of about ``size`` bytes; a longer text stands alone or with short ones."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // size, prepend=0)).tolist()
    return [texts[start:end] for start, end in zip([0, *cuts], [*cuts, len(texts)]) if start < end]

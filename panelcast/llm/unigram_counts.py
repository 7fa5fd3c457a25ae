"""Token counts of a unigram tokenizer, without its tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at a position; dynamic
programming carries only the best score and its number of pieces.  At equal scores the
piece that begins first stays, as in the tokenizers library.  Words recur, so each worker
keeps the counts of those that it has met.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache
from sys import getsizeof

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Bytes that a worker's remembered words may take; when full it starts afresh.
REMEMBERED = 128 << 20


def sentencepiece_vocabulary(path: str) -> bytes:
    """Pieces and scores of a model file, and whether it falls back to bytes, as JSON."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return json.dumps({"pieces": {model.id_to_piece(i): model.get_score(i) for i in plain}, "bytes": any(map(model.is_byte, ids))}).encode()


class Counts(dict):
    """Number of pieces of the words met so far, and the bytes that they take."""

    size = 0


@dataclass(frozen=True)
class Counter:
    automaton: ahocorasick.Automaton
    unknown: float
    bytes: bool
    by_word: bool
    known: Counts

    def pieces(self, text: str) -> int:
        """Number of pieces of the best segmentation of ``text``, whose spaces are already marked."""
        n = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(text):
            ending[end].append(piece)
        score, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end, found in enumerate(ending, 1):
            best = None
            for length, value in sorted(found, reverse=True):
                total = score[end - length] + value
                if best is None or total > best:
                    best, count[end] = total, count[end - length] + 1
            if not any(length == 1 for length, _ in found):
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    best, unknown[end] = total, True
                    count[end] = count[end - 1] + (len(text[end - 1].encode()) if self.bytes else int(not unknown[end - 1]))
            score[end] = best
        return count[n]

    def count(self, text: str) -> int:
        """Tokens of ``text``, with a space put before it; none for an empty text."""
        if not text:
            return 0
        if not self.by_word:
            return self.pieces(SPACE + text.replace(" ", SPACE))
        words = text.replace(SPACE, " ").split(" ")
        if not all(words):  # a run of spaces belongs to the word after it
            joined, gap = [], ""
            for word in words:
                if word:
                    joined.append(gap + word)
                gap = "" if word else gap + SPACE
            words = joined + [gap[1:]] * bool(gap)
        known = self.known
        if known.size > REMEMBERED:
            known.clear()
            known.size = 0
        for word in set(words):
            if word not in known:
                known[word] = self.pieces(SPACE + word)
                known.size += getsizeof(word) + 100  # and its place in the table
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def counter(vocabulary: bytes) -> Counter:
    held = json.loads(vocabulary)
    automaton = ahocorasick.Automaton()
    for piece, score in held["pieces"].items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    # Texts may be cut before a space unless a piece reaches over the cut.
    by_word = SPACE in held["pieces"] and not any(SPACE in piece.lstrip(SPACE) for piece in held["pieces"])
    return Counter(automaton, min(held["pieces"].values()) - UNKNOWN_PENALTY, held["bytes"], by_word, Counts())


def count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; null and empty texts have none."""

    @F.arrow_udf(T.LongType())
    def counts(texts: pa.Array) -> pa.Array:
        count = counter(vocabulary).count
        return pa.array([count(t or "") for t in texts.to_pylist()], pa.int64())

    return docs.select("doc_id", counts("text").alias("n_tokens"))

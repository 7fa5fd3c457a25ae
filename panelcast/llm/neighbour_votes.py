"""Text scores by nearest-neighbour voting in a latent semantic space.

A text becomes the frequencies of its terms, weighted by how rare each is among the
labelled texts: hashed byte trigrams, and words that repeat the word before.  It is projected onto their strongest common directions.  The
labelled vectors are few by construction, so every task has them all and
compares its texts with each of them, block by block.  The nearest vote by similarity.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIGRAMS = 1 << 11
TERMS = TRIGRAMS + 1
DIRECTIONS = 64
#: Labelled texts kept of each label; the fit and the vectors sent to every task are bounded by it.
SAMPLE_PER_LABEL = 2000
NEIGHBOURS = 15
BLOCK = 512


@dataclass(frozen=True)
class Votes:
    """``weights`` x ``directions`` projects term frequencies; ``vectors`` and ``labels`` are the voters."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_shares(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of a text's terms; zeros for a text of less than three bytes."""
    b = np.frombuffer(text or b"", np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(TERMS, np.float32)
    mixed = (b[:-2] * np.uint32(65536) + b[1:-1] * np.uint32(256) + b[2:]) * np.uint32(2654435761)
    counts = np.bincount(mixed >> np.uint32(32 - 11), minlength=TRIGRAMS)
    words = text.split()
    repeats = sum(map(operator.eq, words, words[1:])) / max(1, len(words) - 1)
    return np.sqrt(np.append(counts / len(mixed), repeats)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Votes:
    """Learn from at most ``per_label`` texts of each label 0 and 1, drawn by the hash of their ids.

    ``labels`` has ``doc_id`` and ``label``; null labels take no part.
    """
    drawn = [labels.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for value in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1]).select("doc_id", "label")

    @F.arrow_udf(T.BinaryType())
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([term_shares(t).tobytes() for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", shares("text").alias("shares")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["shares"]))
    values = np.array([np.frombuffer(r["shares"], np.float32) for r in rows], np.float32).reshape(-1, TERMS)
    weights = np.log((1 + len(values)) / (1 + (values > 0).sum(axis=0))).astype(np.float32) + 1
    values = _unit(values * weights)
    _, directions = np.linalg.eigh((values.T @ values).astype(np.float64))
    directions = directions[:, ::-1][:, :DIRECTIONS].astype(np.float32)
    return Votes(weights, directions, _unit(values @ directions), np.array([r["label"] for r in rows], np.float32))


def vote(shares: np.ndarray, model: Votes, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of label 1 among the nearest voters, weighted by similarity; one half where nothing is similar."""
    if not len(model.labels):
        return np.full(len(shares), 0.5)
    k = min(neighbours, len(model.labels))
    similar = _unit(_unit(shares * model.weights) @ model.directions) @ model.vectors.T
    nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0).astype(float) ** 8
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * model.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1), 0.5)


def score(docs: DataFrame, model: Votes) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null, empty and very short texts get one half."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def votes(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), BLOCK):
            block = texts.slice(at, BLOCK).cast(pa.binary()).to_pylist()
            found.append(vote(np.array([term_shares(t) for t in block]), shared.value))
        return pa.array(np.clip(np.concatenate(found or [np.zeros(0)]), 0, 1), pa.float64())

    return docs.select("doc_id", votes("text").alias("score"))

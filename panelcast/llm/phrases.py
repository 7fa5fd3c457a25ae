"""Phrase collocations: words that stand together far more often than apart.

A phrase is frequent if it occurs ``min_count`` times or more.  Counting every phrase of a
corpus exactly would shuffle most of it as text, so there are two passes:

1. Phrases are dealt into hash partitions as 4-byte codes, and every partition keeps a
   Misra-Gries summary.  A full summary lowers all its counters by what the smallest ones
   hold.  There are as many partitions as keep a summary's capacity above the mass of its
   partition divided by ``min_count``; then no frequent phrase is lost.
2. The survivors mark a bitmap of fixed size.  Only phrases that hit it are counted as text,
   and these counts are exact.  Codes or bits that clash let a rare phrase through to the
   exact count, nothing more; a crowded bitmap saves less but loses nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.text import by_size, cut_words
from panelcast.session import materialize

MAX_WORDS = 4
#: Bytes of text that are counted at once in a task.
CHUNK_BYTES = 2 << 20
#: Bytes of text for each hash partition.  They hold no more phrases than twice their number.
PART_BYTES = 16 << 20
#: Bits of the bitmap of survivors (16 MB).
BITMAP_BITS = 1 << 27
#: Lower-cases A-Z, turns what ends a piece into a line feed and a tab into a space.
FOLDED = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b".,;:!?\x0b\x0c\r" + b"\t",
    b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ",
)


def split_words(text: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a text, and for each the number of the piece that it stands in."""
    chars = np.frombuffer(text.translate(FOLDED), np.uint8)
    words, starts = cut_words(chars, (chars != 0x20) & (chars != 0x0A))
    return words, np.cumsum(chars == 0x0A)[starts]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
    """Language, words and their pieces, for some megabytes of text at a time."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for part in by_size(texts, CHUNK_BYTES):
                yield lang, *split_words(b"\n".join(part.to_pylist()))


def _codes(lang: str, words: pa.DictionaryArray, pieces: np.ndarray, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... words: places of their first words, and their hash partitions with codes below."""
    seed = zlib.crc32(lang.encode())
    of_word = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words.dictionary.to_pylist()], np.uint64)
    single = of_word[words.indices.to_numpy()]
    mixed = single
    for n in range(1, MAX_WORDS + 1):
        if n > 1:
            mixed = mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[n - 1 :]
        places = np.flatnonzero(pieces[: len(mixed)] == pieces[n - 1 :])
        spread = mixed[places]
        spread = (spread ^ (spread >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        spread ^= spread >> np.uint64(29)
        part = (spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        yield places, part << np.uint64(32) | spread & np.uint64(0xFFFFFFFF)


def _slots(keys: np.ndarray) -> np.ndarray:
    """The bits that phrases have in the bitmap."""
    return ((keys + (keys >> np.uint64(32)) * np.uint64(0x9E3779B1)) & np.uint64(BITMAP_BITS - 1)).astype(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Per chunk, number of words and hash partition: the codes of the phrases and how often each occurs."""
    for lang, words, pieces in _chunks(batches):
        for _, keys in _codes(lang, words, pieces, parts):
            keys, counts = np.unique(keys, return_counts=True)
            here = (keys >> np.uint64(32)).astype(np.int32)
            starts = np.flatnonzero(np.diff(here, prepend=-1))
            spans = list(zip(starts, [*starts[1:], len(keys)]))
            columns = [pa.array([a[s:e].astype(np.uint32).tobytes() for s, e in spans], pa.binary()) for a in (keys, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(here[starts]), *columns], ["part", "codes", "counts"])


class Summary:
    """A Misra-Gries summary of 4-byte keys: no counter is short by ``min_count`` or more.

    Should a partition have more mass than its capacity allows for, the capacity doubles.
    Counts above ``min_count`` tell nothing more, so a key and its count are sorted as one number.
    """

    def __init__(self, min_count: int, capacity: int):
        self.min_count, self.capacity, self.taken = min_count, capacity, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        counts = np.minimum(np.concatenate([self.counts, counts]), self.min_count)
        both = np.sort(np.concatenate([self.keys, keys]) << np.uint64(32) | counts.astype(np.uint64))
        keys = both >> np.uint64(32)
        starts = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        self.keys, self.counts = keys[starts], np.add.reduceat((both & np.uint64(0xFFFFFFFF)).astype(np.int64), starts)
        while len(self.keys) > self.capacity:
            least = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            if self.taken + least >= self.min_count:
                self.capacity *= 2
                continue
            self.taken += int(least)
            left = self.counts > least
            self.keys, self.counts = self.keys[left], self.counts[left] - least

    def survivors(self) -> np.ndarray:
        return self.keys[self.counts + self.taken >= self.min_count]


def _survivors(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Merge the summaries of the one hash partition in a task; the bits of what may be frequent, from 1 on."""
    summary, waiting, size, part = Summary(min_count, 2 * PART_BYTES // min_count + 1), [], 0, 0
    for batch in batches:
        part = batch["part"][0].as_py() if len(batch) else part
        for codes, counts in zip(batch["codes"], batch["counts"]):
            waiting.append([np.frombuffer(c.as_buffer(), np.uint32).astype(kind) for c, kind in ((codes, np.uint64), (counts, np.int64))])
            size += len(waiting[-1][0])
            if size >= summary.capacity:
                summary.merge(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
    if waiting:
        summary.merge(*map(np.concatenate, zip(*waiting)))
    yield pa.RecordBatch.from_arrays([pa.array(_slots(summary.survivors() | np.uint64(part << 32)) + 1)], ["slot"])


def by_part(summaries: DataFrame, parts: int) -> DataFrame:
    """One task for each hash partition: with hashed numbers some tasks would get several, and others none."""
    return summaries.repartitionById(parts, "part")


def _bitmap(slots: DataFrame) -> np.ndarray:
    """The bitmap of all slots, never above its fixed size."""
    rows = slots.groupBy(F.bitmap_bucket_number("slot").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for at, bits in rows.collect():
        bitmap[(at - 1) * len(bits) : at * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _counts(batches: Iterator[pa.RecordBatch], parts: int, marked: Broadcast) -> Iterator[pa.RecordBatch]:
    """Exact counts, per chunk, of the phrases in the bitmap; the empty phrase counts all words."""
    for lang, words, pieces in _chunks(batches):
        indices, bitmap = words.indices.to_numpy(), marked.value
        phrases, counts = [pa.array([b""], pa.large_binary())], [np.array([len(words)])]
        for n, (places, keys) in enumerate(_codes(lang, words, pieces, parts), 1):
            slots = _slots(keys)
            places = places[(bitmap[slots >> 3] >> (slots & 7)) & 1 == 1]
            names = [str(i) for i in range(n)]
            told = pa.table([indices[places + i] for i in range(n)], names).group_by(names, use_threads=False).aggregate([([], "count_all")])
            phrases.append(pc.binary_join_element_wise(*(words.dictionary.take(told[c].combine_chunks()) for c in names), pa.scalar(b" ", pa.large_binary())))
            counts.append(told["count_all"].to_numpy())
        text, n = pa.concat_arrays(phrases).cast(pa.large_string()).cast(pa.string()), pa.array(np.concatenate(counts).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), text, n], ["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, min_count: int = 30) -> DataFrame:
    """(lang, phrase, n): every phrase of up to four words with ``n`` >= ``min_count``, and all words as ''."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // PART_BYTES)
    summaries = texts.mapInArrow(partial(_summaries, parts=parts), "part int, codes binary, counts binary")
    slots = by_part(summaries, parts).mapInArrow(partial(_survivors, min_count=min_count), "slot long")
    marked = spark.sparkContext.broadcast(_bitmap(slots))
    counted = texts.mapInArrow(partial(_counts, parts=parts, marked=marked), "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _joined(words: F.Column, start: int | F.Column, size: int | F.Column) -> F.Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, min_count: int = 30, contained: int = 80, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of two to four words: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language; ``score`` is 2,000,000 a / (l + r), rounded down.  A phrase is left out if a longer one
    around it occurs at least ``contained`` percent as often.  Case is folded for A-Z, phrases do not
    cross ``. , ; : ! ?`` or a line's end.  A missing language is ``und``; missing and empty texts hold
    no words, and an empty table gives no rows.
    """
    counted = materialize(frequent_phrases(docs, min_count), "phrases")
    words = F.split("phrase", " ", -1)
    known = counted.filter("phrase <> ''")
    longer = known.select("lang", "phrase", "n", words.alias("words")).filter(F.size("words") > 1)

    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined("words", 1, F.col("k")).alias("first"), _joined("words", F.col("k") + 1, F.size("words")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("filter(flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), s -> array_join(slice(words, s, m), ' ')))), p -> p <> phrase)")
    around = longer.filter(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), F.col("n").alias("around"))
    around = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = weakest.join(around, ["lang", "phrase"], "left").filter(
        F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {int(contained)}")
    )

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = free.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    totals = counted.filter("phrase = ''").select("lang", F.col("n").alias("n"))
    return top.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score")
    )

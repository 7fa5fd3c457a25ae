"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target number of words by its weight, up to a number of repeats of
what it has.  Sources are cut into shards of about equal size, and equal blocks of words
go to the shards by highest quotients: a shard of weight w and k blocks so far bids
w / (2k + 1).  Handing out the blocks one by one would be slow, so the divisor at
which exactly all blocks find a taker is searched for instead; it gives the same seats.

A shard then takes its quota from its documents in an order drawn by the seed: whole
rounds first, and what remains as one run of blocks from a drawn starting block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.text import WORD
from panelcast.operators.positions import running_totals
from panelcast.session import Scratch

BLOCK_WORDS = 32
SHARD_WORDS = 1 << 20
SHARD_ROWS = 1 << 16
MAX_REPEATS = 3
SEED = 17


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(sized: DataFrame) -> DataFrame:
    """``source``, its words and its number of shards, by its words or rows."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS), F.ceil(F.col("rows") / SHARD_ROWS))
    return sizes.select("source", "source_size", shards.alias("shards"))


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the given weights in turn, over the sources by code point, null last."""
    ranked = running_totals(sources.withColumn("one", F.lit(1)), [F.asc_nulls_last("source")], "one", "rank", "n")
    turn = F.pmod("rank", F.lit(len(weights))) + 1
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))).drop("one", "rank", "n")


def with_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: all words shared out by weight, at most ``max_repeats`` times a source's size.

    What a full source leaves goes to the others by weight; the level (words for each unit of
    weight) rises until no further source is full.
    """
    limit = F.col("source_size").cast("double") * max_repeats
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (total or 0) / (weight or 1), -1
    while True:
        over = F.col("weight") * level > limit
        count, taken, free = sources.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if count == full or not free:
            return sources.withColumn("target", F.least(F.col("weight") * level, limit))
        level, full = (total - (taken or 0.0)) / free, count


def _bid(target: Column, source_size: Column, shard_size: Column, shard: Sequence[Column]) -> Column:
    """A shard's weight in the apportionment; a trace of its hash settles ties."""
    trace = F.pmod(F.xxhash64(*shard, F.lit(SEED)), F.lit(1 << 20)) / float(1 << 50)
    return F.coalesce(F.try_divide(target * shard_size, source_size), F.lit(0.0)) * (1 + trace)


def _seats(bid: Column, divisor: Column | float) -> Column:
    return F.floor(bid / divisor + 0.5)


def find_divisor(bids: DataFrame, blocks: int, points: int = 32) -> float:
    """The divisor at which the column ``bid`` wins ``blocks`` seats in all; every pass tries many at once."""
    total, shards, highest = bids.agg(F.sum("bid"), F.count(F.lit(1)), F.max("bid")).first()
    if not blocks or not total:
        return float("inf")
    low = total / (blocks + shards / 2 + 1)
    high = total / (blocks - shards / 2 - 1) if blocks > shards / 2 + 1 else 2.1 * highest
    while True:
        step = (high - low) / (points + 1)
        tried = [low + step * i for i in range(1, points + 1)]
        seats = bids.agg(*(F.sum(_seats(F.col("bid"), d)) for d in tried)).first()
        for divisor, won in zip(tried, seats):
            if won == blocks:
                return divisor
        low = max([low, *(d for d, won in zip(tried, seats) if won > blocks)])
        high = min([high, *(d for d, won in zip(tried, seats) if won < blocks)])
        if high - low <= 1e-15 * high:
            return high


def plan_mix(docs: DataFrame, sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` (any columns, with ``doc_id``, ``source`` and ``size``) and how much of each row the mix takes.

    Adds ``source_size``, ``target``, ``rounds`` (times the whole row is taken), ``head`` (words taken
    once more from its start), ``skip`` and ``more`` (words taken after skipping some) and ``taken``.
    ``sized`` holds the same rows without their texts; ``sources`` comes from ``with_targets``.
    """
    shard = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.col("shards"))
    place = lambda rows: rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).withColumn("_shard", shard).drop("_source", "weight", "shards")
    cell = ["source", "_shard"]
    bid = lambda size: _bid(F.col("target"), F.col("source_size"), size, cell)
    scratch = Scratch(docs.sparkSession, "mix_shards")
    shards = place(sized).groupBy(*cell, "target", "source_size").agg(F.sum("size").alias("size"))
    bids = scratch.keep(shards.select("size", bid(F.col("size")).alias("bid")))
    words = bids.agg(F.sum("size")).first()[0] or 0
    divisor = find_divisor(bids, -(-words // BLOCK_WORDS))
    scratch.drop(bids)

    drawn = Window.partitionBy(*cell).orderBy(F.xxhash64("doc_id", F.lit(SEED + 1)), "doc_id", "size")
    end = F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, 0))
    held = F.sum("size").over(Window.partitionBy(*cell))
    out = place(docs).withColumns({"_end": end, "_held": held})
    out = out.withColumn("_quota", F.least(_seats(bid(F.col("_held")), F.lit(divisor)) * BLOCK_WORDS, F.col("_held") * MAX_REPEATS).cast("long"))
    at, left = F.col("_end") - F.col("size"), F.coalesce(F.try_mod("_quota", "_held"), F.lit(0))
    first = F.pmod(F.xxhash64(*cell, F.lit(SEED + 2)), F.ceil(F.greatest("_held", F.lit(1)) / BLOCK_WORDS)) * BLOCK_WORDS
    within = lambda words: F.least(F.greatest(words, F.lit(0)), F.col("size"))
    out = out.withColumns({"rounds": F.coalesce(F.expr("try_divide(_quota - try_mod(_quota, _held), _held)"), F.lit(0)).cast("long"), "skip": within(first - at), "head": within(first + left - F.col("_held") - at)})
    out = out.withColumn("more", F.greatest(within(first + left - at) - F.col("skip"), F.lit(0)))
    taken = F.col("rounds") * F.col("size") + F.col("head") + F.col("more")
    return out.withColumn("taken", taken.cast("long")).drop("_shard", "_end", "_held", "_quota")


def mix_report(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """For every document its words, its source's words and target, and the words that the mix takes of it.

    Null texts have no words and are never taken; null sources form one source; repeated rows count
    each for themselves.  The same rows always give the same mix.
    """
    sized = Scratch(docs.sparkSession, "mix").keep(docs.select("doc_id", "source", word_count("text").alias("size")))
    sources = with_targets(Scratch(docs.sparkSession, "mix").keep(cycled_weights(source_sizes(sized), weights)))
    return plan_mix(sized, sized, sources).select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The mix itself: a row of ``docs`` for every time that it is taken, cut to the words taken.

    Only the rows at the two ends of a shard's run of blocks are cut.
    """
    sized = Scratch(docs.sparkSession, "mix").keep(docs.select("doc_id", "source", word_count("text").alias("size")))
    sources = with_targets(Scratch(docs.sparkSession, "mix").keep(cycled_weights(source_sizes(sized), weights)))
    planned = plan_mix(docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"), word_count("text").alias("size")), sized, sources)
    piece = lambda skip, words: F.struct(skip.cast("long").alias("skip"), words.cast("long").alias("words"))
    whole = F.array_repeat(piece(F.lit(0), F.col("size")), F.col("rounds").cast("int"))
    pieces = F.filter(F.concat(whole, F.array(piece(F.lit(0), F.col("head")), piece(F.col("skip"), F.col("more")))), lambda p: p["words"] > 0)
    taken = planned.select("row", "size", F.explode(pieces).alias("piece"))
    words = F.regexp_extract_all("row.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(words, (F.col("piece.skip") + 1).cast("int"), F.col("piece.words").cast("int")), "")
    text = F.when(F.col("piece.words") < F.col("size"), cut).otherwise(F.col("row.text"))
    return taken.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))

"""Jobs over the text, vector and page tables of a folder: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    byte_bpe,
    mixing,
    neighbour_votes,
    packing,
    phrases,
    pii,
    prefix_trie,
    quality_rules,
    simhash,
    top_inner_products,
    unigram_counts,
    warc,
)
from panelcast.session import new_work_dir

#: Weights of the sources in turn, by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file(folder: str | None = None) -> bytes:
    """The tokenizer's ranks, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the learned quality rules for every document."""
    return quality_rules.document_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = read(spark, tables_dir, "documents")
    return pii.find_personal_data(docs, pii.learn_trees(docs))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    return mixing.mix_report(read(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    tokens = read(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode_and_decode("text", rank_file()).alias("t"))
    return tokens.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("t.ids", ","), 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of highest inner product with every fiftieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return top_inner_products.top_k(vectors, F.col("vec_id") % 50 == 0, k=5, scale=256)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives and list their records as read back."""
    folder = new_work_dir(spark, "warc")
    warc.write_archives(read(spark, tables_dir, "pages"), folder)
    return warc.read_records(spark, folder)


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by its nearest labelled neighbours; a fifth of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = neighbour_votes.fit(docs, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = neighbour_votes.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens in every document."""
    vocabulary = unigram_counts.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return unigram_counts.count_tokens(read(spark, tables_dir, "documents"), vocabulary)


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What conversations share from their first turn on, after each took over the start of another."""
    return prefix_trie.prefix_trie(prefix_trie.branched(read(spark, tables_dir, "conversations")))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in every language."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 4,096."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.packed_sequences(read(spark, tables_dir, "documents"), f.read())

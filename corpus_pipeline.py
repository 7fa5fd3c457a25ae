"""From raw documents to a tokenized training mix, stage by stage.

Every stage reads what the one before has written, so a lost executor costs no more than
the stage that runs, and a stopped run can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import byte_bpe, jobs, mixing, pii, quality_rules, simhash
from panelcast.session import new_work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as it is after a stage that changes texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed floor or a learned quality rule rejects."""
    return quality_rules.keep_good_documents(docs, jobs.read(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=3)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(pii.mask_personal_data(docs, pii.learn_trees(docs)))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that every source has its share of the words."""
    return _recounted(mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS))


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text that they decode to."""
    tokens = docs.select("doc_id", "source", byte_bpe.encode_and_decode("text", jobs.rank_file()).alias("t"))
    return tokens.select("doc_id", "source", "t.ids", F.size("t.ids").cast("long").alias("n_tokens"), F.col("t.decoded").cast("string").alias("decoded"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", private_documents),
    ("source mix", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's table stays under the checkpoint folder."""
    docs, root = jobs.read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

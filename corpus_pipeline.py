"""A training corpus from raw documents, in five stages.

Every stage takes ``(spark, docs, root)`` and works on all that the one before
kept.  ``root`` holds the corpus tables.  Stages filter or rewrite documents and
keep their columns; the last returns token sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import contamination, packing, private, quality, simhash
from transitlens.llm.storage import stored
from transitlens.session import work_dir

# Ids of dropped documents are broadcast up to this many, some 50 MB in memory.
BROADCAST_IDS = 1_000_000


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from all labels.

    Without labels of both kinds there is nothing to learn, and every document stays.
    """
    labels = spark.read.parquet(f"{root}/labels.parquet")
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi").where("quality IN (0, 1)")
    if known.select("quality").distinct().count() < 2:
        return docs
    return _without(docs, lambda keyed: quality.score_quality(keyed, labels, F.lit(True)).where("predicted = 0"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; repeated rows become one."""
    kept = _without(docs, lambda keyed: simhash.near_duplicates(keyed, shingle=4, max_bits=4).where("doc_id != component_id"))
    repeated = docs.select(_key(docs).alias("key")).groupBy("key").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.distinct()


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return _without(docs, lambda keyed: contamination.contaminated(keyed, benchmark))


def without_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by its kind."""
    clean = private.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of binary length up to 2048."""
    return packing.pack(docs, packing.read_tokenizer())


def _key(docs: DataFrame) -> Column:
    """The document's id; for rows without one a hash of all they hold, greater than ids usually are."""
    return F.coalesce(F.col("doc_id"), F.xxhash64(*docs.columns).bitwiseAND((1 << 62) - 1) + F.lit(1 << 62))


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less those whose key ``find`` returns as ``doc_id``.

    Only ids are shuffled to find them; texts are where there are too many ids to broadcast.
    """
    dropped = stored(find(docs.withColumn("doc_id", _key(docs))).select(F.col("doc_id").alias("dropped_key")).distinct(), "dropped")
    few = dropped.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(dropped) if few else dropped, _key(docs) == F.col("dropped_key"), "left_anti")


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

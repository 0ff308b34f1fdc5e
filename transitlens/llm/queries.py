"""The operators of this package applied to a folder of corpus tables.

Every function takes ``(spark, root)``; ``root`` holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (contamination, hyperminhash, interactions, language, licences, neighbours, packing, private,
                             quality, repeats, simhash, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces of binary length up to 2048, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, root, "documents"), packing.read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash over four-word shingles and its group at four or fewer differing bits."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the 35-word windows that occur elsewhere, as counts and a digest of what is kept."""
    kept = repeats.remove_repeated_passages(_table(spark, root, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _remainder(modulus: int):
    """A fixed split of documents: a checksum of the id's decimal text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document, learned from two thirds of them."""
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    found = language.identify_language(_table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document, learned from the labels of three quarters of them."""
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    found = quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _spans_text(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: pattern matches per kind with a digest, and all spans."""
    found = private.find_private_data(_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["pattern"])
    return found.select(
        "doc_id",
        *[_count(base, kind).alias(f"n_{kind}") for kind in private.KINDS],
        F.sha2(_spans_text(base).cast("binary"), 256).alias("base_sha256"),
        _spans_text(F.col("spans")).alias("spans"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item that share a passage, replaced words tolerated."""
    return contamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents with its family."""
    return licences.scan_licences(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors by cosine to every fiftieth vector."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's whitened place along the first 32 components, one row per component."""
    found = whitening.whiten(_table(spark, root, "embeddings"), components=32)
    parts = F.arrays_zip("whitened", "explained")
    return found.select("vec_id", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "identity_error",
                        F.posexplode(parts).alias("at", "part")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def shingle_set_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies: sets of three-word shingles that share 85% of their union."""
    return hyperminhash.near_duplicates(_table(spark, root, "documents"), shingle=3, percent=85)


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, at each step of each of their 120 orders."""
    failures = interactions.document_failures(_table(spark, root, "documents"))
    return interactions.filter_interactions(failures, _table(spark, root, "labels"))

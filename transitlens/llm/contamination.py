"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask over a few consecutive words that ignores some of them.
Every position of every document is hashed under each mask and joined with the
hashes of the benchmark items, so a passage is found although words in it were
replaced.  Around each hit the document is laid along the item, and the best
window of the overlap decides.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word offsets that each mask keeps.  With two replaced words anywhere in 13, the
# first still hits somewhere.
MASKS = [(0, 1, 3, 6, 7), (0, 1, 2, 3, 4)]
# Passages of fewer than LONG_WORDS words need shorter masks: with a fifth of the
# words replaced anywhere in 5 to 12, one of these still hits.
SHORT_MASKS = [(0, 1, 2), (0, 1, 3)]
LONG_WORDS = 13
SHORTEST_ITEM = 5
# Seeds of the benchmark that are broadcast at a time; larger benchmarks are
# searched in slices of this size.
SLICE_SEEDS = 500_000


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")


def _seeds(at: Column, words: Column, masks: list[tuple[int, ...]]) -> Column:
    """One hash per mask for the words from ``at`` on; words past the end are left out."""
    return F.array(*[F.xxhash64(F.lit(m), *[F.get(words, at + o) for o in mask]) for m, mask in enumerate(masks)])


def _positions(words: Column, masks: list[tuple[int, ...]]) -> Column:
    reach = min(mask[-1] for mask in masks) + 1
    return F.when(F.size(words) >= reach, F.sequence(F.lit(0), F.size(words) - reach))


def contaminated(docs: DataFrame, benchmark: DataFrame, overlap_words: int = 13, similarity: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``doc_id, item_id, word_start, matched_words, window_words`` of each document and item that overlap.

    A document is contaminated by an item when some ``overlap_words`` consecutive
    words of the item (all of them, if it has fewer) stand in the document with
    at least ``similarity`` of them equal in place.  Words are runs of letters
    and digits, lower-cased.  ``word_start`` is where the item's first word falls
    in the document, negative if that is before its start.  Items shorter than
    five words, null texts and null ids are not compared; an item that is repeated, or a
    document row that is, gives one result.  Other columns are not read.  The masks
    find every such passage at a ``similarity`` of 0.8 or more and up to 13 ``overlap_words``.
    """
    items = (benchmark.select(F.col(item_col).alias("item_id"), _words(text_col).alias("item_words"))
             .where("item_id IS NOT NULL").where(F.size("item_words") >= SHORTEST_ITEM).distinct())
    short = F.least(F.size("item_words"), F.lit(overlap_words)) < LONG_WORDS
    masks = MASKS if items.where(short).isEmpty() else MASKS + SHORT_MASKS
    planted = (items.select("item_id", "item_words", F.explode(_positions(F.col("item_words"), masks)).alias("item_at"))
               .select("item_id", "item_at", F.size("item_words").alias("item_size"),
                       F.explode(F.when(short, _seeds(F.col("item_at"), F.col("item_words"), masks))
                                 .otherwise(_seeds(F.col("item_at"), F.col("item_words"), MASKS))).alias("seed")))
    slices = max(1, -(-planted.count() // SLICE_SEEDS))
    texts = (docs.select(F.col(id_col).alias("doc_id"), _words(text_col).alias("words")).where("doc_id IS NOT NULL")
             .select("doc_id", "words", F.explode(_positions(F.col("words"), masks)).alias("at"))
             .select("doc_id", "words", "at", F.explode(_seeds(F.col("at"), F.col("words"), masks)).alias("seed")))
    own = F.pmod(F.xxhash64("item_id"), F.lit(slices))
    return reduce(DataFrame.unionByName, [
        _overlaps(texts, planted.where(own == part), items.where(own == part), overlap_words, similarity)
        for part in range(slices)])


def _overlaps(texts: DataFrame, planted: DataFrame, items: DataFrame, overlap_words: int,
              similarity: float) -> DataFrame:
    start = F.col("at") - F.col("item_at")
    # The words that lie along the item, with ``ahead`` of them missing before the text's start.
    laid = F.slice("words", F.greatest(start, F.lit(0)) + 1,
                   F.least(F.col("item_size"), F.col("item_size") + start))
    hits = (texts.join(F.broadcast(planted), "seed")
            .select("doc_id", "item_id", start.alias("word_start"), laid.alias("laid")).distinct())
    ahead = F.greatest(-F.col("word_start"), F.lit(0))
    equal = F.transform("item_words", lambda w, i: F.when(
        F.get("laid", F.when(i >= ahead, i - ahead).otherwise(-1)).eqNullSafe(w), 1).otherwise(0))
    window = F.least(F.size("item_words"), F.lit(overlap_words))
    matched = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("equal") - F.col("window_words") + 1),
        lambda i: F.aggregate(F.slice("equal", i, F.col("window_words")), F.lit(0), lambda a, b: a + b)))
    best = (hits.join(F.broadcast(items), "item_id")
            .select("doc_id", "item_id", "word_start", equal.alias("equal"), window.alias("window_words"))
            .withColumn("matched_words", matched)
            .where(F.col("matched_words") >= F.col("window_words") * similarity))
    return (best.groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("word_start", "matched_words", "window_words"),
                          F.struct("matched_words", -F.col("word_start"))).alias("b"))
            .select("doc_id", "item_id", "b.*"))

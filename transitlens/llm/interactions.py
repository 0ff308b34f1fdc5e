"""Filter interactions: what every filter removes, in every order of applying them.

Documents are dealt into ranges of parts and ids.  For each part of a range every filter
has a posting list, the sorted ids of the documents that fail it.  What a filter
removes after others is its list less the union of theirs, so 80 differences of
lists answer all 120 orders of five filters.  Their sizes add up over the ranges.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm import words
from transitlens.llm.storage import stored

# A: few words, B: repetitive, C: many capitals, D: markup characters, E: repeats an earlier document.
FILTERS = "ABCDE"
_MARKUP = np.isin(np.arange(256), list(b"#$%&*|"))


def text_failures(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text the filters A to D that it fails, as bits from the lowest."""
    starts, ends, first = words.find_words(data, at)
    count = np.diff(first)
    rows = np.repeat(np.arange(len(count)), count)
    hashed = words.word_hashes(data, starts, ends)
    order = np.lexsort((hashed, rows))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashed[order][1:] != hashed[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    distinct = np.bincount(rows[order][new], minlength=len(count))

    def holds(found: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(found), at))

    points = holds((data & 0xC0) != 0x80)
    failed = [count < 50, 100 * distinct < 65 * count, 100 * holds((data >= 65) & (data <= 90)) > 5 * points,
              holds(_MARKUP[data]) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def document_failures(docs: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``part, doc_id, failed`` for every row; bit i of ``failed`` stands for the i-th of ``FILTERS``.

    A null part is an empty string and a null text is empty.  A document fails E
    where any smaller id has an identical text; a row without an id never does.
    """
    def judge(batches):
        for batch in batches:
            for a, b in words.row_slices(batch.column(2)):
                data, at = words.text_bytes(batch.column(2).slice(a, b - a))
                raw = data.tobytes()
                same = [xxhash.xxh3_128_digest(raw[x:y]) for x, y in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(text_failures(data, at), pa.int32()),
                     pa.array(same, pa.binary())], names=["part", "doc_id", "failed", "same"])

    picked = docs.select(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    seen = stored(picked.mapInArrow(judge, "part string, doc_id long, failed int, same binary"), "filter-failures")
    earliest = stored(seen.groupBy("same").agg(F.min("doc_id").alias("earliest"), F.count("*").alias("times"))
                      .where("times > 1").drop("times"), "repeated-texts")
    repeats = F.when(F.col("doc_id") > F.col("earliest"), 1 << FILTERS.index("E")).otherwise(0)
    return seen.join(earliest, "same", "left").select("part", "doc_id", F.col("failed").bitwiseOR(repeats).alias("failed"))


def missing_from(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids that are not in ``others``, both sorted; each search leaps to its place in the longer list."""
    if not len(ids) or not len(others):
        return ids
    if len(ids) <= len(others):
        at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
        return ids[others[at] != ids]
    at = np.searchsorted(ids, others)
    keep = np.ones(len(ids) + 1, dtype=bool)
    keep[at[ids[np.minimum(at, len(ids) - 1)] == others]] = False
    return ids[keep[:-1]]


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sorted union of two sorted lists; ids of the shorter are inserted at their places in the longer."""
    short, long = sorted((one, other), key=len)
    new = missing_from(short, long)
    return np.insert(long, np.searchsorted(long, new), new) if len(new) else long


def _list_sizes(batches):
    """Sizes of all differences of posting lists for each run of rows of one part, which come sorted by part and id."""
    every = range(len(FILTERS))
    for batch in batches:
        part = batch.column(0).dictionary_encode()
        code = part.indices.to_numpy()
        failed, good, toxic = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
        cuts = [0, *(np.flatnonzero(code[1:] != code[:-1]) + 1).tolist(), len(code)] if len(code) else []
        out = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            # Ids are numbered within the run, so that rows that share an id stay apart.
            lists = [np.flatnonzero(failed[a:b] >> f & 1) for f in every]
            unions = [np.zeros(0, np.int64)]
            for before in range(1, 1 << len(FILTERS)):
                last = before.bit_length() - 1
                unions.append(merged(unions[before ^ 1 << last], lists[last]))
            for before, union in enumerate(unions):
                for f in every:
                    if not before >> f & 1:
                        gone = missing_from(lists[f], union)
                        out.append((part.dictionary[int(code[a])].as_py(), before, f, b - a, len(lists[f]), len(union), len(gone),
                                    int(good[a:b][gone].sum()), int(toxic[a:b][gone].sum())))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _SIZES.types, strict=True)]
                                         if out else [pa.array([], t) for t in _SIZES.types], schema=_SIZES)


_SIZES = pa.schema([("part", pa.string()), ("before", pa.int32()), ("filter", pa.int32()),
                    *((c, pa.int64()) for c in ("docs", "failing", "gone_before", "removed", "good_lost", "toxic_lost"))])


def _steps(docs: DataFrame) -> DataFrame:
    """``filter_order, step, filter, before`` for every place in every order; ``before`` has the bits of the earlier filters."""
    rows = [("".join(FILTERS[f] for f in order), k + 1, f, sum(1 << g for g in order[:k]))
            for order in permutations(range(len(FILTERS))) for k, f in enumerate(order)]
    return docs.sparkSession.createDataFrame(rows, "filter_order string, step int, filter int, before int")


def filter_interactions(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, per part.

    ``failures`` is the result of :func:`document_failures`; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  A document counts as good or toxic where any of
    its labels says 1; without a label it is neither.  Returns ``part``,
    ``filter_order``, ``step`` and, of the part's documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail the filter, removed before),
    ``unique_fails`` (fail only this filter), ``good_lost`` and ``toxic_lost``
    (removed here) and ``shapley`` (removed by the filter, added up over all
    orders).  Rows that repeat an id count each.  An empty table gives no rows.
    """
    def any_is_one(c: str) -> Column:
        return F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c)

    known = labels.where("quality = 1 OR toxic = 1").groupBy("doc_id").agg(any_is_one("quality"), any_is_one("toxic"))
    rows = stored(failures.join(known, "doc_id", "left").select(
        "part", "failed", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"), "doc_id"),
        "labelled-failures")
    ranges = rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id").drop("doc_id")
    kinds = {"int32": "int", "int64": "long"}
    sizes = ranges.mapInArrow(_list_sizes, ", ".join(f"{f.name} {kinds.get(str(f.type), 'string')}" for f in _SIZES))
    counted = [f.name for f in _SIZES][3:]
    total = stored(sizes.groupBy("part", "before", "filter").agg(*[F.sum(c).alias(c) for c in counted]), "filter-lists")

    others = len(FILTERS) - 1
    weight = F.element_at(F.array(*[F.lit(factorial(k) * factorial(others - k)) for k in range(others + 1)]),
                          F.bit_count("before").cast("int") + 1)
    alone = F.bit_count("before") == others
    whole = total.groupBy("part", "filter").agg(F.sum(F.col("removed") * weight).alias("shapley"),
                                                F.sum(F.when(alone, F.col("removed"))).alias("unique_fails"))
    found = total.join(whole, ["part", "filter"]).join(F.broadcast(_steps(failures)), ["before", "filter"])
    return found.select(
        "part", "filter_order", "step", (F.col("docs") - F.col("gone_before") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")

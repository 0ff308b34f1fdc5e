"""Near-dedup of word sets by HyperMinHash.

A document is the set of its word shingles.  A hash puts each shingle into one
of ``REGISTERS`` buckets; a bucket keeps its least value in two bytes, as the number of
leading zeros and the mantissa bits after them.  Documents that share a band of
registers are candidates.  Their similarity is estimated from the equal
registers, less those expected to be equal by chance, and only groups connected
by likely pairs have their full sets compared.

Equal sets count as one from the start.  A band or group shared by very many
sets is dealt into parts that are compared two at a time, and every comparison
reports only links that connect something new, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import words
from transitlens.llm.components import components
from transitlens.llm.storage import stored

REGISTERS = 128
# Two sets of similarity 0.85 share none of 32 bands of 4 registers once in 10**10 pairs.
BAND = 4
_MANTISSA = 10
# Sets and shingles of one group that are compared in one piece.
GROUP_ROWS = 2048
GROUP_SHINGLES = 1_000_000
# How far, in standard errors, an estimate may fall short before a pair is ruled out.
_DOUBT = 5.0


def shingle_sets(column, shingle: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in order.

    ASCII capitals are lower-cased.  A text with fewer words than ``shingle`` is one
    shingle; one without words has none.
    """
    out = []
    for a, b in words.row_slices(column):
        data, at = words.text_bytes(column.slice(a, b - a))
        data = words.LOWER[data]
        starts, ends, first = words.find_words(data, at)
        hashed = words.word_hashes(data, starts, ends)
        count = np.diff(first)
        rows = np.repeat(np.arange(b - a), count)
        last = np.minimum(np.arange(len(starts)) + shingle, first[rows + 1])
        whole = (last - np.arange(len(starts)) == shingle) | (np.arange(len(starts)) == first[rows])
        begin = np.flatnonzero(whole)
        rolled = words.mix(words.rolling(hashed, begin, last[begin]))
        cuts = np.searchsorted(begin, first)
        out += [np.unique(rolled[x:y]) for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
    return out


def registers(hashes: np.ndarray) -> np.ndarray:
    """The ``REGISTERS`` registers of a set of 64-bit hashes; an empty one is 0.

    The low bits choose the bucket.  Of the rest the least value counts: greater
    registers mean more leading zeros, then a smaller mantissa.
    """
    out = np.zeros(REGISTERS, np.uint16)
    value = (hashes >> np.uint64(7)) | np.uint64(1)
    # Doubles hold the position of the highest bit and the bits after it.
    bits = value.astype(np.float64).view(np.uint64)
    zeros = np.minimum(1023 + 57 - (bits >> np.uint64(52)), 62)
    mantissa = (bits >> np.uint64(52 - _MANTISSA)) & np.uint64((1 << _MANTISSA) - 1)
    packed = ((zeros << np.uint64(_MANTISSA)) | (np.uint64((1 << _MANTISSA) - 1) - mantissa)) + np.uint64(1)
    np.maximum.at(out, (hashes & np.uint64(REGISTERS - 1)).astype(np.intp), packed.astype(np.uint16))
    return out


def estimate(one: np.ndarray, others: np.ndarray, size: float, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of one set to others, from their registers, and the number of buckets that each estimate rests on.

    Registers that are equal although their least shingles differ are expected
    with a rate that falls with the mantissa bits and is highest for sets of equal size.
    """
    used = np.count_nonzero((others | one) != 0, axis=1)
    equal = np.count_nonzero((others == one) & (others != 0), axis=1)
    ratio = np.minimum(size, sizes) / np.maximum(size, sizes)
    chance = 0.169919487 * 2.0 ** -_MANTISSA * 4 * ratio / (1 + ratio) ** 2 * used
    return np.maximum(equal - chance, 0) / np.maximum(used, 1), used


def _likely(one, others, size, sizes, similarity: float) -> np.ndarray:
    found, used = estimate(one, others, size, sizes)
    return found >= similarity - _DOUBT * np.sqrt(similarity * (1 - similarity) / np.maximum(used, 1))


def forest(count: int, close) -> list[tuple[int, int]]:
    """Links that connect all of ``count`` items within reach of each other, at most one for each.

    ``close(x, left)`` tells which of the items ``left`` are close to ``x``.
    """
    left, links = np.arange(count), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = close(x, left)
            hit = left[near].tolist()
            links += [(x, y) for y in hit]
            queue += hit
            left = left[~near]
    return links


def _grouped(compare):
    """Applies ``compare`` to each run of rows with equal ``group``, ``x`` and ``y`` in a sorted stream."""
    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            if not table.num_rows:
                continue
            key = np.column_stack([table[c].to_numpy() for c in ("group", "x", "y")])
            cuts = np.concatenate([[0], np.flatnonzero(np.any(key[1:] != key[:-1], axis=1)) + 1])
            # The last group may go on in the next batch.
            held = table.slice(cuts[-1])
            if len(cuts) > 1:
                yield compare(table.slice(0, cuts[-1]).combine_chunks(), cuts)
        if held is not None:
            yield compare(held.combine_chunks(), np.array([0, held.num_rows]))

    return run


def _links(nodes: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(nodes[ends[:, i]]) for i in (0, 1)], names=["a", "b"])


def _likely_links(similarity: float):
    def compare(table: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        nodes, size = table["node"].to_numpy(), table["size"].to_numpy().astype(np.float64)
        prints = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        found = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            own, sizes = prints[a:b], size[a:b]
            found += [(a + x, a + y) for x, y in forest(b - a, lambda x, left: _likely(
                own[x], own[left], sizes[x], sizes[left], similarity))]
        return _links(nodes, found)

    return compare


def _confirmed_links(percent: int, shingle: int):
    def compare(table: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
        nodes, found = table["node"].to_numpy(), []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            sets = shingle_sets(table["text"].slice(a, b - a), shingle)
            size = np.array([len(s) for s in sets])
            names, flat = np.unique(np.concatenate(sets), return_inverse=True)
            at = np.concatenate([[0], np.cumsum(size)])

            def close(x, left):
                own = np.zeros(len(names), np.int64)
                own[flat[at[x]:at[x + 1]]] = 1
                both = np.add.reduceat(own[flat], at[:-1])[left]
                return 100 * both >= percent * (size[x] + size[left] - both)

            found += [(a + x, a + y) for x, y in forest(b - a, close)]
        return _links(nodes, found)

    return compare


def _compared(rows: DataFrame, parts: DataFrame, links) -> DataFrame:
    """Links found among the rows of each ``group``; ``parts`` says into how many parts a group is dealt."""
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (rows.join(parts, "group").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
             .drop("parts", "own", "other"))
    return (dealt.repartition("group", "x", "y").sortWithinPartitions("group", "x", "y")
            .mapInArrow(_grouped(links), "a long, b long").distinct())


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, n_shingles, digest, registers`` of each row; ``digest`` is the same only for equal sets."""
    def compute(batches):
        for batch in batches:
            sets = shingle_sets(batch.column(1), shingle)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], names=["doc_id", "n_shingles", "digest", "registers"])

    return docs.mapInArrow(compute, "doc_id long, n_shingles long, digest binary, registers binary")


def near_duplicates(docs: DataFrame, shingle: int = 3, percent: int = 85, id_col: str = "doc_id",
                    text_col: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every input row.

    Documents are linked when the intersection of their shingle sets is at least
    ``percent`` percent of the union.  ``component_id`` is the smallest ``doc_id``
    reachable, itself included, and ``kept`` marks the document with that id.

    A text with fewer words than ``shingle`` has one shingle.  Null texts and those
    without words have none and are linked with nothing.  A row without an id gets
    the component of its set, null where no row of that set has an id, and is not
    kept.  Rows that share an id count as one document, linked with all that either
    is.  Other columns of ``docs`` are not read.
    """
    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    seen = stored(sketches(picked, shingle), "shingle-sketches")
    sets = stored(seen.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers"))
        .where("node IS NOT NULL"), "shingle-sets")
    width = 2 * BAND
    band = F.explode(F.filter(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.struct(
        i.alias("i"), F.substring("registers", i * width + 1, F.lit(width)).alias("value"))),
        lambda b: b["value"] != F.lit(bytes(width))))
    bands = sets.select("node", band.alias("band")).select("node", F.xxhash64("band.i", "band.value").alias("group"))
    shared = stored(bands.groupBy("group").count().where("count > 1").select(
        "group", F.ceil(F.col("count") / group_rows).cast("int").alias("parts")), "shared-bands")
    members = bands.join(shared.select("group"), "group").join(sets.select("node", "size", "registers"), "node")
    likely = components(_compared(members, shared, _likely_links(percent / 100)))

    # The least node of each group is not among its own links.
    placed = stored(likely.select("node", F.col("component").alias("group"))
                    .union(likely.select(F.col("component").alias("node"), F.col("component").alias("group")).distinct()),
                    "likely-groups")
    texts = picked.withColumnRenamed("doc_id", "node").join(placed, "node")
    crowd = stored(sets.join(placed, "node").groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / group_rows), F.ceil(F.sum("size") / GROUP_SHINGLES)).cast("int").alias("parts")), "group-parts")
    linked = components(_compared(texts, crowd, _confirmed_links(percent, shingle)))

    classes = stored(sets.join(linked, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")), "set-components")
    return seen.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(False)).alias("kept"))

"""SimHash near-dedup: links documents whose fingerprints differ in few bits.

A fingerprint is cut into blocks.  Fingerprints that differ in at most ``d``
bits leave all but ``d`` blocks equal, so joining on every choice of
``blocks - d`` blocks finds each such pair; the Hamming distance is then
checked.  Equal fingerprints are merged first.  A key shared by very many
fingerprints is split into parts that are compared two at a time, so no task
holds more than a bounded group, and each comparison reports only links that
connect something new, not all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import words
from transitlens.llm.components import components
from transitlens.llm.storage import stored

# Fingerprints of one key that are compared in one piece.
GROUP_ROWS = 2048
_SMALL_GROUP = 6


def fingerprint(text: bytes, shingle: int) -> int:
    """The unsigned 64-bit SimHash of a text over its word shingles, repeats included."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    length = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    end = np.cumsum(length + 1) - 1
    digest = xxhash.xxh64_intdigest
    hashed = np.array([digest(joined[a:b], 42) for a, b in
                       zip((end - length)[:1 - shingle or None].tolist(), end[shingle - 1:].tolist(), strict=True)],
                      dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashed), 8192):
        bits = np.unpackbits(hashed[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashed), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and its SimHash ``fingerprint`` (the 64 bits as a signed long), one row per input row.

    ASCII capitals are lower-cased; a text with fewer words than ``shingle`` is
    one shingle; a null text or one without words has fingerprint zero.
    """
    def compute(batches):
        for batch in batches:
            texts = batch.column(1)
            found = np.zeros(len(texts), dtype=np.uint64)
            for a, b in words.row_slices(texts):
                data, at = words.text_bytes(texts.slice(a, b - a))
                raw = data.tobytes()
                for i in range(b - a):
                    found[a + i] = fingerprint(raw[at[i]:at[i + 1]], shingle)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(compute, "doc_id long, fingerprint long")


def block_masks(count: int, max_bits: int) -> list[int]:
    """Masks of the shared blocks, narrow enough that ``count`` random fingerprints rarely meet."""
    blocks = max_bits + 1
    while blocks < 16 and 64 * (blocks - max_bits) / blocks < log2(max(2, count)) + 2:
        blocks += 1
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    part = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(part, blocks - max_bits)]


def _forest(prints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all fingerprints of a group within reach, at most one for each."""
    left, near, far = np.arange(len(prints)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            close = np.bitwise_count(prints[left] ^ prints[x]) <= max_bits
            hit = left[close]
            if len(hit):
                near.append(np.full(len(hit), x))
                far.append(hit)
                queue.extend(hit.tolist())
                left = left[~close]
    return near, far


def _compare(max_bits: int):
    """Links within each group of a stream of rows sorted by group."""
    def links(keys, prints, nodes):
        new = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        bounds = np.concatenate([[0], new, [len(prints)]])
        size = np.diff(bounds)
        group = np.repeat(size, size)
        near, far = [], []
        for step in range(1, _SMALL_GROUP):
            at = np.flatnonzero((group[:-step] > step) & (group[:-step] <= _SMALL_GROUP))
            at = at[np.all(keys[at] == keys[at + step], axis=1)]
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
            near.append(at)
            far.append(at + step)
        for k in np.flatnonzero(size > _SMALL_GROUP):
            a, b = _forest(prints[bounds[k]:bounds[k + 1]], max_bits)
            near += [x + bounds[k] for x in a]
            far += [x + bounds[k] for x in b]
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[np.concatenate(x).astype(np.int64)]) for x in (near, far)], names=["a", "b"])

    def compare(batches):
        rest = None
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64)
                                    for i in range(batch.num_columns)])
            rows = rows if rest is None else np.concatenate([rest, rows])
            if not len(rows):
                continue
            # The last group may go on in the next batch.
            cut = len(rows) - int(np.argmin(np.append(np.all(rows[::-1, :4] == rows[-1, :4], axis=1), False)))
            rest = rows[cut:]
            if cut:
                yield links(rows[:cut, :4], rows[:cut, 4].view(np.uint64), rows[:cut, 5])
        if rest is not None and len(rest):
            yield links(rest[:, :4], np.ascontiguousarray(rest[:, 4]).view(np.uint64), rest[:, 5])

    return compare


def near_links(prints: DataFrame, max_bits: int = 4, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct ``fingerprint`` values with a ``node`` id each.
    Any two fingerprints that close are connected through the links returned.
    """
    masks = block_masks(prints.count(), max_bits)
    keyed = prints.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("choice"),
                                     F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
                            for i, m in enumerate(masks)])).alias("k"), "fingerprint", "node",
    ).select("k.choice", "k.key", "fingerprint", "node")
    crowded = (keyed.groupBy("choice", "key").count().where(F.col("count") > group_rows)
               .select("choice", "key", F.ceil(F.col("count") / group_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (keyed.join(crowded, ["choice", "key"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("choice", "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                     "fingerprint", "node"))
    group = ["choice", "key", "x", "y"]
    return (dealt.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(_compare(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every input row.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable, itself included.
    Documents without words share fingerprint zero and are linked like any
    other.  A row without an id gets the component of its fingerprint; it is
    null where no row of that fingerprint has an id.  Repeated rows come back
    repeated.  Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"),
                      "distinct-fingerprints")
    joined = components(near_links(distinct, max_bits))
    classes = stored(distinct.join(joined, "node", "left")
                     .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "classes")
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")

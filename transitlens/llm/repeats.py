"""Substring dedup: removes every passage of fixed length that also occurs elsewhere.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  Documents
are dealt into chunks; a chunk sends each distinct hash once to the task that
owns the hash's range, so a passage found in a third of all documents costs one
entry per chunk.  That task reports the hashes seen in several chunks back to
the chunks that sent them.  Each chunk then marks the words under repeated
windows; overlapping windows merge into maximal intervals.

Windows are equal when their 64-bit hashes are equal.  For n distinct windows
about n * n / 2**65 pairs collide: none are expected below some billion windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import words

_CHUNKS_PER_PARTITION = 4
_RANGES_PER_PARTITION = 1


def window_hashes(data, at, window: int):
    """Hash of each window, its first word, and the word counts and bounds per row."""
    starts, ends, first = words.find_words(data, at)
    rows = np.repeat(np.arange(len(at) - 1), np.diff(first))
    begin = np.flatnonzero(np.arange(len(starts)) + window <= first[rows + 1]) if len(starts) else np.zeros(0, int)
    hashed = words.mix(words.rolling(words.word_hashes(data, starts, ends), begin, begin + window))
    return hashed, begin, starts, ends, first


def _chunk_hashes(column, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's distinct window hashes in order, and whether each occurs more than once."""
    parts = [window_hashes(*words.text_bytes(column.slice(a, b - a)), window)[0] for a, b in words.row_slices(column)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    found, times = np.unique(np.concatenate(parts), return_counts=True)
    return found, times > 1


def _send(window: int, ranges: int):
    def send(table: pa.Table) -> pa.Table:
        found, _ = _chunk_hashes(table["text"].combine_chunks(), window)
        owner = ((found >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        cuts = np.searchsorted(owner, np.arange(ranges + 1, dtype=np.uint64))
        kept = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "owner": pa.array(kept, pa.int32()),
            "chunk": pa.array(np.full(len(kept), table["chunk"][0].as_py()), pa.int32()),
            "hashes": pa.array([found[cuts[k]:cuts[k + 1]].tobytes() for k in kept], pa.binary()),
        })
    return send


def _reply(table: pa.Table) -> pa.Table:
    sent = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["hashes"]]
    every = np.sort(np.concatenate(sent))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    chunks, out = [], []
    for chunk, hashes in zip(table["chunk"].to_pylist(), sent, strict=True):
        if len(repeated):
            hit = hashes[_member(hashes, repeated)]
            if len(hit):
                chunks.append(chunk)
                out.append(hit.tobytes())
    return pa.table({"chunk": pa.array(chunks, pa.int32()), "hashes": pa.array(out, pa.binary())})


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(known, values)
    return known[np.minimum(at, len(known) - 1)] == values


def _remove(window: int):
    def remove(docs: pa.Table, replies: pa.Table) -> pa.Table:
        column = docs["text"].combine_chunks() if docs.num_rows else pa.array([], pa.string())
        found, twice = _chunk_hashes(column, window)
        known = np.unique(np.concatenate(
            [found[twice], *(np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in replies["hashes"])]))
        total, removed, spans, texts = [], [], [], []
        for a, b in words.row_slices(column):
            data, at = words.text_bytes(column.slice(a, b - a))
            hashed, begin, starts, ends, first = window_hashes(data, at, window)
            hit = begin[_member(hashed, known)]
            depth = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(depth, hit, 1)
            np.add.at(depth, hit + window, -1)
            covered = np.cumsum(depth[:-1]) > 0
            gone = np.concatenate([[0], np.cumsum(covered)])
            raw = data.tobytes()
            for i in range(b - a):
                lo, hi = first[i], first[i + 1]
                parts = raw[at[i]:at[i + 1]].split()
                n = int(gone[hi] - gone[lo])
                cut = []
                if n:
                    here = np.concatenate([[False], covered[lo:hi], [False]])
                    edges = np.flatnonzero(here[1:] != here[:-1])
                    cut = edges.reshape(-1, 2).tolist()
                    parts = [w for x, y in zip([0, *edges[1::2]], [*edges[::2], len(parts)], strict=True)
                             for w in parts[x:y]]
                total.append(int(hi - lo))
                removed.append(n)
                spans.append([{"start": x, "end": y} for x, y in cut])
                texts.append(b" ".join(parts))
        return pa.table({
            "doc_id": docs["doc_id"],
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(total, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        })
    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Removes each word covered by a window of ``window`` words that starts anywhere else too.

    Returns one row per input row: ``doc_id``, ``text`` (the kept words joined by
    one space), ``n_words``, ``n_removed`` and ``removed`` (maximal intervals of
    word positions, end exclusive).  All occurrences go, the first one included;
    windows are judged on the input.  A null text counts as empty; texts shorter
    than the window, and empty tables, lose nothing.  Repeated rows count as
    occurrences of each other.  Other columns of ``docs`` are not read.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = _CHUNKS_PER_PARTITION * partitions
    dealt = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(chunks)).cast("int").alias("chunk"),
    )
    sent = dealt.groupBy("chunk").applyInArrow(
        _send(window, _RANGES_PER_PARTITION * partitions), "owner int, chunk int, hashes binary")
    replies = sent.groupBy("owner").applyInArrow(_reply, "chunk int, hashes binary")
    return dealt.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        _remove(window),
        "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>")

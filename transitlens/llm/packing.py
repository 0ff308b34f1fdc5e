"""Packing by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two:
whole sequences of the greatest length, then the binary digits of what is
left.  A piece is a sequence of its own, so no sequence holds tokens of two
documents and none needs padding.  Training draws batches from pieces of one
length; ``length`` is the bucket to partition or sort by.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlens.llm import words

# How byte-level BPE vocabularies split text before merging.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters beyond ASCII, Latin-1 and Latin Extended-A, whose classes may differ
# between the two libraries' Unicode versions.
_UNUSUAL = re.compile("[^\t\n\r\x20-\x7e¡-ſ]")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """A byte-level BPE vocabulary as bytes with their merge ranks, or None if its ids are not in merge order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    # Byte-level vocabularies write the bytes without a visible character as U+0100 and on.
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    model = spec["model"]
    vocabulary, merges = model.get("vocab", {}), model.get("merges", [])
    pairs = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    ids = [vocabulary.get(p, -1) for p in pairs]
    in_order = ids == list(range(256, 256 + len(ids))) and all(vocabulary.get(c, 256) < 256 for c in byte)
    if model.get("type") != "BPE" or not in_order or len(vocabulary) != 256 + len(ids):
        return None
    return {bytes(byte[c] for c in token): rank for token, rank in vocabulary.items()}


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, without special tokens added.

    Byte-level BPE vocabularies with the usual split pattern are merged by
    tiktoken, which gives the same ids several times faster.  It cannot split texts
    with very long runs of blanks; those go to the exact tokenizer.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    spec = json.loads(tokenizer_json)
    split = spec.get("pre_tokenizer") or {}
    usual = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
             and not spec.get("normalizer"))
    added = [t["content"] for t in spec.get("added_tokens", [])]
    ranks = byte_ranks(spec) if usual else None
    fast = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}) if ranks else None

    def encode(text: str) -> np.ndarray:
        if fast and not any(t in text for t in added) and not _UNUSUAL.search(text):
            try:
                return fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, greatest first, that add up to ``tokens``; none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_json: str, longest: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Cuts every document into pieces of binary length, one row per piece.

    ``longest`` must be a power of two.  Returns ``doc_id``, ``start`` (tokens of
    the document before the piece), ``length``, ``ids`` (the token ids as
    little-endian unsigned 32-bit integers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` (always 0).  A null or empty text is the end
    id alone.  Repeated rows are packed each time; an empty table gives no
    rows.  Other columns of ``docs`` are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64())])

    def cut(batches):
        encode = encoder(shared.value)
        for batch in batches:
            for a, b in words.row_slices(batch.column(1)):
                out = [[] for _ in schema]
                for doc, text in zip(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist(), strict=True):
                    ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4").tobytes()
                    start, total = 0, len(ids) // 4
                    for length in binary_lengths(total, longest):
                        piece = ids[4 * start:4 * (start + length)]
                        for column, value in zip(out, (doc, start, length, piece, total), strict=True):
                            column.append(value)
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(out, schema, strict=True)],
                                                 schema=schema)

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = picked.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

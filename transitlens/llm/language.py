"""Language identification with string kernels.

Two texts are as similar as the share of byte n-grams (of one to four bytes)
that they have in common, counting presence only.  A Nystroem map over landmark
texts turns that kernel into features for one ridge regression per language.
Everything after the presence vector is linear, so the landmarks, the map and
the regressions multiply into one matrix, and a batch of texts is scored by a
single matrix product.  Nearly every n-gram occurs somewhere in a very long text,
so long texts are scored in pieces, whose scores are averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import words
from transitlens.llm.sampling import labelled_sample

GRAM_BITS = 15
_ORDERS = 4
_BATCH_TEXTS = 128
_PIECE_BYTES = 4000


def presence(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows of 0/1: which hashed n-grams of one to four bytes occur in each text."""
    out = np.zeros((len(at) - 1, 1 << GRAM_BITS), dtype=np.uint8)
    small = words.LOWER[data].astype(np.uint32)
    small[words.SEPARATOR[data] | ((data >= 33) & (data < 65))] = 32
    gram = np.zeros(len(small), dtype=np.uint32)
    for order in range(_ORDERS):
        gram = (gram[1:] if order else gram) << np.uint32(8) | small[order:]
        slot = ((gram + np.uint32(order * 0x51ED2701)) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
        for i in range(len(at) - 1):
            out[i, slot[at[i]:max(at[i], at[i + 1] - order)]] = 1
    return out


def _norm(found: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(found.sum(axis=1, dtype=np.int64), 1)).astype(np.float32)[:, None]


def pieces(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of about equal pieces of at most ``size`` bytes, and the text each belongs to; an empty text is one piece."""
    length = np.diff(at)
    count = np.maximum(1, -(-length // size))
    owner = np.repeat(np.arange(len(length)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return np.append(at[owner] + within * length[owner] // count[owner], at[-1]), owner


def text_scores(data: np.ndarray, at: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Each text's score for each language: the mean over its pieces, weighted by how much each piece tells."""
    cuts, owner = pieces(at, _PIECE_BYTES)
    total, weight = np.zeros((len(at) - 1, matrix.shape[1])), np.zeros((len(at) - 1, 1))
    for a in range(0, len(owner), _BATCH_TEXTS):
        bounds = cuts[a:a + _BATCH_TEXTS + 1]
        found = presence(data[bounds[0]:bounds[-1]], bounds - bounds[0])
        np.add.at(total, owner[a:a + _BATCH_TEXTS], found.astype(np.float32) @ matrix)
        np.add.at(weight, owner[a:a + _BATCH_TEXTS], _norm(found))
    return total / weight


def fit(found: np.ndarray, languages: list[str], landmarks: int, penalty: float) -> tuple[list[str], np.ndarray]:
    """The languages and the matrix that maps a normalised presence row to their scores."""
    names = sorted(set(languages))
    marks = np.unique(np.linspace(0, len(found) - 1, min(landmarks, len(found))).astype(int))
    base = found[marks].astype(np.float32) / _norm(found[marks])
    kernel = np.vstack([(found[i:i + 256].astype(np.float32) / _norm(found[i:i + 256])) @ base.T
                        for i in range(0, len(found), 256)]).astype(np.float64)
    value, vector = np.linalg.eigh(kernel[marks])
    keep = value > 1e-6 * value.max()
    nystroem = vector[:, keep] / np.sqrt(value[keep])
    x = kernel @ nystroem
    y = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    weight = 1 / np.array([languages.count(a) for a in languages])[:, None]
    weight *= len(languages) / len(names)
    ridge = np.linalg.solve(x.T @ (x * weight) + penalty * np.eye(x.shape[1]), x.T @ (y * weight))
    return names, (base.T.astype(np.float64) @ (nystroem @ ridge)).astype(np.float32)


def identify_language(docs: DataFrame, trained_on, per_language: int = 400, landmarks: int = 240,
                      penalty: float = 0.3, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    Learns from the text and non-null language of rows that meet ``trained_on``
    (a condition on ``doc_id``), about ``per_language`` of each language.
    ``score`` is the estimated probability of the predicted language.  A text
    that is null or has no letter is ``und`` with score 0, as is every text
    when nothing can be learned.  Equal scores go to the first name in order.
    """
    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                         F.col(lang_col).cast("string").alias("lang"))

    def pack_bits(batches):
        for batch in batches:
            for a, b in words.row_slices(batch.column(1)):
                found = presence(*words.text_bytes(batch.column(1).slice(a, b - a)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(a, b - a), pa.array([np.packbits(r).tobytes() for r in found], pa.binary())],
                    names=["lang", "grams"])

    known = picked.where("lang IS NOT NULL AND text RLIKE '[^ -@]'").where(trained_on)
    sample = (labelled_sample(known, "lang", "doc_id", per_language)
              .mapInArrow(pack_bits, "lang string, grams binary").toArrow().sort_by([("lang", "ascending"),
                                                                                     ("grams", "ascending")]))
    names, matrix = [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    if sample.num_rows:
        found = np.unpackbits(np.frombuffer(b"".join(sample["grams"].to_pylist()), np.uint8)).reshape(sample.num_rows, -1)
        names, matrix = fit(found, sample["lang"].to_pylist(), landmarks, penalty)
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    def predict(batches):
        for batch in batches:
            texts = batch.column(1)
            for a in range(0, len(texts), _BATCH_TEXTS):
                part = texts.slice(a, _BATCH_TEXTS)
                lang, score = ["und"] * len(part), np.zeros(len(part))
                if names:
                    values = text_scores(*words.text_bytes(part), shared.value)
                    odds = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
                    best = values.argmax(axis=1)
                    top = odds[np.arange(len(part)), best] / odds.sum(axis=1)
                    for i, text in enumerate(part.to_pylist()):
                        if text and (text[0].isalpha() or any(map(str.isalpha, text))):
                            lang[i], score[i] = names[best[i]], top[i]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(part)), pa.array(lang), pa.array(score)],
                                                 names=["doc_id", "lang_pred", "score"])

    return picked.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")

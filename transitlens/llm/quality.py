"""Quality classifier: boosted trees over statistics of the whole text.

One pass over the texts computes a short row of statistics per document, which
is stored; fitting and scoring read only those.  The statistics describe case,
symbols, repetition and line shapes, of the document and of its worst lines.
They do not depend on the language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import boosting, words
from transitlens.llm.sampling import labelled_sample
from transitlens.llm.storage import stored

STATISTICS = [
    "log_words", "word_length", "upper", "digits", "symbols", "sentence_marks", "words_per_line", "distinct_words",
    "repeated_neighbours", "short_words", "capitalised", "no_letter_words", "symbol_words",
    "worst_line_repeated", "worst_line_symbols", "worst_line_upper", "junk_line_share", "top_word", "longest_word",
]
_UPPER, _DIGIT, _LETTER, _SYMBOL, _MARK = (np.zeros(256, dtype=bool) for _ in range(5))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?"]] = True
_MARK[[ord(c) for c in ".,;:?"]] = True
# Words a line needs before its shares count.
_LINE_WORDS = 4


def statistics(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a text without words is all zeros."""
    rows = len(at) - 1
    starts, ends, first = words.find_words(data, at)
    out = np.zeros((rows, len(STATISTICS)))
    if not len(starts):
        return out

    def running(values):
        return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])

    n = np.diff(first)
    row = np.repeat(np.arange(rows), n)
    length = ends - starts
    upper, digit, letter, symbol, mark = (running(t[data]) for t in (_UPPER, _DIGIT, _LETTER, _SYMBOL, _MARK))
    hashed = words.word_hashes(data, starts, ends)
    same = np.zeros(len(starts), dtype=bool)
    same[1:] = (hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])
    with_symbol = symbol[ends] > symbol[starts]
    no_letter = letter[ends] == letter[starts]
    all_upper = (upper[ends] - upper[starts] > 1) & (upper[ends] - upper[starts] >= (letter[ends] - letter[starts]) * 0.6)

    key = np.sort(words.mix(hashed + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
                  | row.astype(np.uint64) << np.uint64(44))
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    of = (key[begins] >> np.uint64(44)).astype(np.int64)
    top = np.zeros(rows)
    np.maximum.at(top, of, np.diff(np.append(begins, len(key))))

    # Lines: a word starts one after each line break and at each text's start.
    breaks = running(data == 10)
    line = breaks[starts] + row
    opens = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
    in_line = np.diff(np.append(opens, len(starts)))
    full, line_row = in_line >= _LINE_WORDS, row[opens]
    worst = []
    for flag in (same, with_symbol | no_letter, all_upper):
        share = np.where(full, np.add.reduceat(flag.astype(np.int64), opens) / in_line, 0)
        most = np.zeros(rows)
        np.maximum.at(most, line_row, share)
        worst.append((most, share))
    junk = np.bincount(line_row, np.where(np.max([s for _, s in worst], axis=0) > 0.4, in_line, 0), rows)

    def per_word(flag):
        return np.bincount(row, flag, rows)

    w, size = np.maximum(n, 1), np.maximum(np.diff(at), 1)
    spread = [x[at[1:]] - x[at[:-1]] for x in (upper, digit, letter, symbol, mark)]
    longest = np.zeros(rows)
    np.maximum.at(longest, row, length)
    columns = [
        np.log1p(n), per_word(length) / w, spread[0] / np.maximum(spread[2], 1), spread[1] / size, spread[3] / size,
        spread[4] / w, w / np.maximum(np.bincount(line_row, minlength=rows), 1), np.bincount(of, minlength=rows) / w,
        per_word(same) / w, per_word(length <= 3) / w, per_word(_UPPER[data[starts]]) / w, per_word(no_letter) / w,
        per_word(with_symbol) / w, *(m for m, _ in worst), junk / w, top / w, np.log1p(longest),
    ]
    out[:] = np.column_stack(columns)
    out[n == 0] = 0
    return out


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``statistics`` (an array in the order of ``STATISTICS``) of each whole text."""
    def compute(batches):
        for batch in batches:
            for a, b in words.row_slices(batch.column(1)):
                found = statistics(*words.text_bytes(batch.column(1).slice(a, b - a)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a),
                     pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())],
                    names=["doc_id", "statistics"])

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(compute, "doc_id long, statistics array<double>")


def score_quality(docs: DataFrame, labels: DataFrame, trained_on, per_label: int = 12_000, threshold: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``.

    ``labels`` has the id and ``quality`` (1 good, 0 bad, null ignored);
    ``trained_on`` is a condition on ``doc_id`` that says which labels may be
    learned from.  The trees are fitted on about ``per_label`` documents of each
    class.  ``score`` is the estimated probability of class 1 and ``predicted``
    is 1 from ``threshold`` up.  Null and empty texts are scored by their
    all-zero statistics; without labels every score is 0.5.
    """
    seen = stored(document_statistics(docs, id_col, text_col), "document-statistics")
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    rows = known.where("quality IN (0, 1)").where(trained_on).join(seen, "doc_id")
    sample = labelled_sample(rows, "quality", "doc_id", per_label)
    counts = {r[0]: r[1] for r in rows.groupBy("quality").count().collect()}
    table = sample.select("quality", "statistics", F.xxhash64("statistics").alias("place")).toArrow().sort_by("place")
    x = np.array(table["statistics"].to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
    y = table["quality"].to_numpy().astype(float)
    model = boosting.fit(x, y)
    if len(counts) == 2 and 0 < y.sum() < len(y):
        # The sample evens out the classes; put the odds back to those of all labelled rows.
        model.base += float(np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum())))

    def score(batches):
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            p = model.probability(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return seen.mapInArrow(score, "doc_id long, score double, predicted int")

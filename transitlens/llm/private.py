"""Personal data: fixed patterns, and spans that a character tagger adds.

Patterns find plain addresses and numbers.  A bidirectional LSTM with CRF
transitions, trained on passages whose spans the patterns label, also finds
numbers in forms the patterns miss, such as a phone number without its country
code or a card number with other digits beside it.  An added span must keep
clear of the pattern spans and pass its kind's own check (digit count, part
size, checksum).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import tagger, words

KINDS = ["email", "ip", "card", "phone"]
# "Not inside a run, unless a search begins here" finds the same matches as the
# bare pattern without retrying at every character of a long run.
_PATTERNS = {
    "email": regex.compile(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": regex.compile(r"(?:(?<![0-9])|\G)[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": regex.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NEEDS = regex.compile("[0-9@]")
WINDOW = 96
_STRIDE = 48
_CLASSES = 20


def _luhn(digits: str) -> bool:
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a span's text can be of its kind: part size, digit count and checksum."""
    digits = "".join(c for c in text if "0" <= c <= "9")
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every valid pattern match, in order."""
    if not _NEEDS.search(text):
        return []
    found = []
    for k, kind in enumerate(KINDS):
        if (kind == "email" and "@" not in text) or (kind == "phone" and "+" not in text):
            continue
        found += [(m.start(), k, m.end()) for m in _PATTERNS[kind].finditer(text) if valid(kind, m[0])]
    return sorted(found)


def character_classes(text: str) -> np.ndarray:
    """One class per character: letters by case, digits, and each mark that spans are written with."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    table = np.full(129, 1, dtype=np.int8)
    table[48:58], table[97:123], table[65:91] = 2, 3, 4
    for i, c in enumerate("@.-+() \n_%:,=/"):
        table[ord(c)] = 5 + i
    table[128] = 19
    return table[np.minimum(code, 128)]


def _rows(classes: np.ndarray, starts) -> np.ndarray:
    padded = np.concatenate([classes, np.zeros(WINDOW, np.int8)])
    return np.stack([padded[s:s + WINDOW] for s in starts])


def training_rows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows around the pattern spans of a text and their tags.

    Each phone span is also given without its country code, and each card span
    with further digits after it, which the patterns would not find.
    """
    rows, tags = [], []
    for start, kind, end in pattern_spans(text):
        if end - start > WINDOW // 2:
            continue
        forms = [(text[:start], text[start:end], text[end:])]
        if KINDS[kind] == "phone" and " " in text[start:end]:
            forms.append((text[:start], text[start:end].split(" ", 1)[1], text[end:]))
        if KINDS[kind] == "card":
            forms.append((text[:start], text[start:end], " 09/27" + text[end:]))
        for before, span, after in forms:
            lead = (7 * len(rows) + start) % (WINDOW - len(span))
            piece = (before[-lead:] if lead else "") + span + after[:WINDOW]
            at = min(lead, len(before))
            tag = np.zeros(WINDOW, dtype=np.int8)
            for s, k, e in pattern_spans(piece):
                if s < WINDOW and (e <= at or s >= at + len(span)):
                    tag[s:e] = 2 + 2 * k
                    tag[s] = 1 + 2 * k
            tag[at:at + len(span)] = 2 + 2 * kind
            tag[at] = 1 + 2 * kind
            rows.append(_rows(character_classes(piece), [0])[0])
            tags.append(tag)
    if not rows and (hit := _NEEDS.search(text)):
        rows.append(_rows(character_classes(text[max(0, hit.start() - 40):][:WINDOW]), [0])[0])
        tags.append(np.zeros(WINDOW, np.int8))
    return np.array(rows, np.int8).reshape(-1, WINDOW), np.array(tags, np.int8).reshape(-1, WINDOW)


def added_spans(texts: list[str], base: list[list[tuple[int, int, int]]], model: tagger.Tagger):
    """For each text the tagger's valid spans clear of ``base``.

    Windows overlap by half; each character takes the scores of both, weighted
    by how far it is from the window's edge, and one Viterbi pass per stretch of
    windows decides.  A span needs a digit or an @, so windows without one are
    never part of a span and are left out.
    """
    out = [[] for _ in texts]
    for i, text in enumerate(texts):
        taken = bytearray(len(text))
        for s, _, e in base[i]:
            taken[s:e] = b"\1" * (e - s)
        hits = np.array([m.start() for m in _NEEDS.finditer(text)])
        if not len(hits):
            continue
        block = np.unique(np.concatenate([hits // _STRIDE - 1, hits // _STRIDE]))
        block = block[block >= 0]
        classes = character_classes(text)
        for run in np.split(block, np.flatnonzero(np.diff(block) > 1) + 1):
            # Long stretches are decoded in parts that overlap by whole windows.
            for a in range(0, len(run), 256):
                part = run[max(0, a - 2):a + 258]
                scores, _ = model.emissions(_rows(classes, part * _STRIDE))
                joined = np.zeros(((len(part) + 1) * _STRIDE, 1, scores.shape[2]), np.float32)
                weight = np.zeros((len(joined), 1, 1), np.float32)
                centre = (1 + np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])).astype(np.float32)[:, None, None]
                for j in range(len(part)):
                    joined[j * _STRIDE:j * _STRIDE + WINDOW] += scores[:, j:j + 1] * centre
                    weight[j * _STRIDE:j * _STRIDE + WINDOW] += centre
                tags = model.decode(joined / weight)[0]
                begins = np.flatnonzero(tags % 2 == 1)
                for s in begins.tolist():
                    kind, e = int(tags[s]) // 2, s + 1
                    while e < len(tags) and tags[e] == tags[s] + 1:
                        e += 1
                    start = int(part[0]) * _STRIDE + s
                    end = min(len(text), int(part[0]) * _STRIDE + e)
                    words_edge = (start == 0 or not text[start - 1].isalnum()) and (end == len(text) or not text[end].isalnum())
                    span = text[start:end]
                    if words_edge and 1 not in taken[start:end] and _shape(KINDS[kind], span) and valid(KINDS[kind], span):
                        out[i].append((start, kind, end))
                        taken[start:end] = b"\1" * (end - start)
    return out


def _shape(kind: str, span: str) -> bool:
    """Whether an added span has no characters that its kind is never written with."""
    if kind == "email":
        return span.count("@") == 1 and 0 < span.index("@") < len(span) - 1 and not any(c.isspace() for c in span)
    if kind == "ip":
        return regex.fullmatch(r"[0-9]+(\.[0-9]+){3}", span) is not None
    return regex.fullmatch(r"[(+]?[0-9][0-9 ().-]*[0-9]", span) is not None and (kind == "card" or " " in span or "-" in span)


def _spans(texts: list[str], model: tagger.Tagger | None) -> list[list[tuple[int, int, int, bool]]]:
    """``(start, kind, end, pattern)`` of each text's spans, in order."""
    base = [pattern_spans(t) for t in texts]
    added = added_spans(texts, base, model) if model else [[] for _ in texts]
    return [sorted([(*s, True) for s in own] + [(*s, False) for s in extra]) for own, extra in zip(base, added, strict=True)]


def find_private_data(docs: DataFrame, training_texts: int = 1500, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, text, spans`` for every row; a null text counts as empty.

    ``spans`` lists ``kind, start, end, pattern`` in order of start and kind, in
    code points with the end exclusive; ``pattern`` is false for spans that the
    tagger added.  The tagger learns from about ``training_texts`` texts with a
    digit or an @; where there are none, only the patterns apply.  Repeated rows
    come back repeated.  Other columns of ``docs`` are not read.
    """
    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    model = _fit(picked, training_texts)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))

    def find(batches):
        for batch in batches:
            for a, b in words.row_slices(batch.column(1)):
                spans = [[{"kind": KINDS[k], "start": s, "end": e, "pattern": p} for s, k, e, p in own]
                         for own in _spans(batch.column(1)[a:b].to_pylist(), model)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(spans, kind)],
                    names=["doc_id", "text", "spans"])

    return picked.mapInArrow(
        find, "doc_id long, text string, spans array<struct<kind:string,start:long,end:long,pattern:boolean>>")


def _fit(texts: DataFrame, training_texts: int) -> tagger.Tagger | None:
    def windows(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                rows, tags = training_rows(text)
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r.tobytes() for r in rows[:32]], pa.binary()),
                         pa.array([t.tobytes() for t in tags[:32]], pa.binary())], names=["classes", "tags"])

    marked = texts.where("text RLIKE '[0-9@]'")
    total = marked.count()
    if not total:
        return None
    share = F.pmod(F.xxhash64(F.lit("tagger"), "text"), F.lit(1_000_000)) / 1e6 < training_texts / total
    found = (marked.select("text").distinct().where(share).mapInArrow(windows, "classes binary, tags binary")
             .toArrow().sort_by([("classes", "ascending"), ("tags", "ascending")]))
    if not found.num_rows:
        return None
    rows, tags = (np.frombuffer(b"".join(found[c].to_pylist()), np.int8).reshape(-1, WINDOW) for c in ("classes", "tags"))
    return tagger.train(rows, tags, _CLASSES, len(KINDS))


def redact(docs: DataFrame, training_texts: int = 1500, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    Of spans that overlap, the first is named.  A null text becomes empty.
    """
    whole = docs.withColumn(text_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    model = _fit(whole.select(F.col(text_col).alias("text")), training_texts)
    names = docs.columns
    at = names.index(text_col)

    def without(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
        parts, done = [], 0
        for start, kind, end, _ in spans:
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def replace(batches):
        for batch in batches:
            for a, b in words.row_slices(batch.column(at)):
                part = batch.slice(a, b - a)
                texts = part.column(at).to_pylist()
                clean = pa.array(map(without, texts, _spans(texts, model)), pa.string())
                yield pa.RecordBatch.from_arrays([clean if i == at else c for i, c in enumerate(part.columns)], names=names)

    return whole.mapInArrow(replace, whole.schema)

"""Each operator against a brute-force version, an exact round trip or held-out labels.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import data_dir
from transitlens.llm import (contamination, language, licences, neighbours, packing, private, quality, repeats,
                             simhash)

SCHEMA = "doc_id long, text string, lang string, spans string, words string, chunk int"


def docs(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, langs[i] if langs else None, "x", "y", 7) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n, stems="abcdefghij"):
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    shared = prose(rng, 40)
    near = prose(rng, 200).split()
    changed = [*near[:100], "zzz", *near[101:]]
    return [None, "", "  \n\t ", "one", shared, f"{prose(rng, 9)} {shared} {prose(rng, 9)}", " ".join(near),
            " ".join(changed), " ".join(near), "é ß\x0b漢 😀 A<|endoftext|>b", prose(rng, 30_000)]


def test_packing_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    rows = packing.pack(docs(spark, odd_texts), packing.read_tokenizer(), longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0 for r in rows)
    for i, text in enumerate(odd_texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_repeated_passages_match_brute_force(spark, odd_texts):
    rows = {r.doc_id: r for r in repeats.remove_repeated_passages(docs(spark, odd_texts), window=12).collect()}
    split = [(t or "").encode().split() for t in odd_texts]
    seen = {}
    for w in split:
        for i in range(len(w) - 11):
            seen[tuple(w[i:i + 12])] = seen.get(tuple(w[i:i + 12]), 0) + 1
    for d, w in enumerate(split):
        gone = {j for i in range(len(w) - 11) if seen[tuple(w[i:i + 12])] > 1 for j in range(i, i + 12)}
        assert rows[d].text.encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)
        assert (rows[d].n_words, rows[d].n_removed) == (len(w), len(gone))


def test_near_duplicates_match_brute_force(spark, odd_texts):
    texts = [*odd_texts, *(odd_texts[6] + f" end{i}" for i in range(40))]
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = [simhash.fingerprint((t or "").encode(), 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 4)
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert rows[3].fingerprint % 2 ** 64 == xxhash.xxh64_intdigest(b"one", 42)


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = list({centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(120)})
    frame = spark.createDataFrame([(p - 2 ** 64 if p >> 63 else p, i) for i, p in enumerate(prints)],
                                  "fingerprint long, node long")
    from transitlens.llm.components import components

    joined = components(simhash.near_links(frame, 4, group_rows=16)).collect()
    assert {r.node for r in joined} == set(range(1, len(prints))) and {r.component for r in joined} == {0}


def test_benchmark_passage_with_replaced_words(spark):
    rng = random.Random(2)
    item, other = prose(rng, 20), prose(rng, 20)
    part = item.split()[2:15]
    part[3] = part[9] = "zzzz"
    texts = [f"{prose(rng, 50)} {item}. {prose(rng, 9)}", " ".join(part), prose(rng, 200), None, "", item[:9]]
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "a b"), (1, item)], "item_id long, text string")
    found = contamination.contaminated(docs(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1)]
    assert {r.doc_id: r.matched_words for r in found} == {0: 13, 1: 11}


def test_short_benchmark_items_with_any_allowed_replacement(spark):
    texts, items = [], []
    for size in range(5, 13):
        item = [f"w{size}x{i}" for i in range(size)]
        items.append((size, " ".join(item)))
        for count in range(1, size // 5 + 1):
            for gone in combinations(range(size), count):
                changed = ["other" if i in gone else w for i, w in enumerate(item)]
                texts.append(f"before it {' '.join(changed)} and after")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated(docs(spark, texts), bench).collect()
    assert {r.doc_id for r in found} == set(range(len(texts)))
    assert {r.word_start for r in found} == {2}


def test_language_on_held_out_texts(spark):
    rng = random.Random(3)
    texts = [prose(rng, 30, "abcde" if i % 2 else "defgh") for i in range(80)] + [None, "12 34", ""]
    langs = ["aa" if i % 2 else "hh" for i in range(80)] + [None, "aa", "hh"]
    rows = {r.doc_id: r for r in language.identify_language(docs(spark, texts, langs), F.col("doc_id") < 40).collect()}
    assert [rows[i].lang_pred for i in range(40, 80)] == langs[40:80]
    assert [(rows[i].lang_pred, rows[i].score) for i in (80, 81, 82)] == [("und", 0.0)] * 3


def test_language_of_very_long_texts(spark):
    known = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("lang IS NOT NULL AND length(text) > 200")
    known = known.select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    by_lang = {r.lang: r.texts for r in known.where(held_out).groupBy("lang").agg(F.collect_list("text").alias("texts")).collect()}
    long = []
    for n, (lang, texts) in enumerate(sorted(by_lang.items())):
        for i in range(4):
            part = texts[i::4]
            joined = " ".join(part)
            long.append((-1 - 4 * n - i, joined * (200_000 // len(joined) + 1), lang))
    told = known.unionByName(spark.createDataFrame(long, "doc_id long, text string, lang string"))
    found = language.identify_language(told, ~held_out & (F.col("doc_id") >= 0)).where("doc_id < 0").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in long}


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    texts = [prose(rng, 40) if i % 2 else " ".join([prose(rng, 1)] * 40) for i in range(200)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(200, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.score_quality(docs(spark, texts), labels, F.col("doc_id") < 120).collect()}
    assert [rows[i].predicted for i in range(120, 200)] == [i % 2 for i in range(120, 200)]
    assert 0 <= rows[200].score == rows[201].score <= 1


def test_private_data_spans_and_redaction(spark):
    texts = ["mail a.b@c.example.org now", "host 10.1.2.300 and 10.1.2.30", "card 4111 1111 1111 1111.", "+1 (319) 555-2133 x", None]
    found = {r.doc_id: r.spans for r in private.find_private_data(docs(spark, texts)).collect()}
    assert [[(s.kind, s.start, s.end) for s in found[i] if s.pattern] for i in range(5)] == [
        [("email", 5, 22)], [("ip", 20, 29)], [("card", 5, 24)], [("phone", 0, 17)], []]
    clean = private.redact(docs(spark, texts))
    assert clean.columns == docs(spark, texts).columns
    assert clean.where("doc_id = 0").first().text == "mail <EMAIL> now"


def test_licence_notices(spark):
    rng = random.Random(7)
    texts = [f"{prose(rng, 20)}\nReleased under the MIT License.\n{prose(rng, 9)}", prose(rng, 50), None, ""]
    rows = licences.scan_licences(docs(spark, texts)).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in rows] == [(0, 1, "MIT")]


def test_reserved_rights_and_unlisted_licences(spark):
    rng = random.Random(9)
    notices = {"All rights reserved.": "Copyright", "Copyright (c) 2019 Ann Example": "Copyright",
               "Licensed under the Artistic License 2.0.": "unknown",
               "Distributed under the Sleepycat Public License.": "unknown", "Released under the MIT License.": "MIT",
               "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
               "Released under the GNU Affero General Public License.": "AGPL", "Licensed under the GPL.": "GPL",
               "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA"}
    texts = [f"{prose(rng, 20)}\n{n}\n{prose(rng, 9)}" for n in notices]
    rows = licences.scan_licences(docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in rows) == [(i, 1, f) for i, f in enumerate(notices.values())]


def test_wrapped_licence_notice_is_found_once(spark):
    header = ["# This program is free software: you can redistribute it and/or modify",
              "# it under the terms of the GNU General Public License as published by",
              "# the Free Software Foundation, either version 3 of the License, or", "# (at your option) any later version."]
    rng = random.Random(11)
    texts = ["\n".join([prose(rng, 9), *header, "#", prose(rng, 9)]),
             "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\n" + "\n".join(header[:3])]
    rows = licences.scan_licences(docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in rows) == [
        (0, 1, "GPL"), (1, 0, "MIT"), (1, 1, "Apache"), (1, 2, "GPL")]


@pytest.mark.parametrize("limits", [{}, {"_CELL_ROWS": 50, "_SLICE_ROWS": 20, "_BLOCK_QUERIES": 3}],
                         ids=["one cell", "many cells, slices and blocks"])
def test_nearest_vectors_recall_and_odd_vectors(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(8)
    points = rng.normal(size=(1500, 16))
    points[100:140] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [1.0]), (None, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") % 50 == 0).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -np.round(score, 12)))[:5].tolist()
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        hits, total = hits + len(set(best) & set(mine)), total + 5
        if q == 100:
            assert mine == [101, 102, 103, 104, 105]
    assert hits / total >= 0.9 and {r.query_id for r in found} == set(range(0, 1500, 50))



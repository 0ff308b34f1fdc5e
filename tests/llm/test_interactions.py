"""The filter audit against filters applied one after the other, on texts made up for the test."""

import random
import re
from itertools import permutations

import numpy as np

from transitlens.llm import interactions


def expected(rows, labels):
    earliest = {}
    for _, i, text in rows:
        if i is not None:
            earliest[text or ""] = min(i, earliest.get(text or "", i))
    parts = {}
    for part, i, text in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": re.search(r"[#$%&*|]", text) is not None, "E": i is not None and i > earliest[text]}
        own = [(q, t) for j, q, t in labels if j == i and i is not None]
        parts.setdefault(part or "", []).append((fails, any(q == 1 for q, _ in own), any(t == 1 for _, t in own)))
    out, orders = {}, ["".join(o) for o in permutations("ABCDE")]
    for part, docs in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left, gone = docs, []
            for step, f in enumerate(order, 1):
                removed = [d for d in left if d[0][f]]
                left = [d for d in left if not d[0][f]]
                alone = sum(d[0][f] and sum(d[0].values()) == 1 for d in docs)
                out[part, order, step] = [len(left), len(removed), sum(d[0][f] for d in gone), alone,
                                          sum(d[1] for d in removed), sum(d[2] for d in removed)]
                total[f] += len(removed)
                gone += removed
        for order in orders:
            for step, f in enumerate(order, 1):
                out[part, order, step].append(total[f])
    return out


def test_matches_filters_applied_in_every_order(spark):
    rng = random.Random(8)
    texts = [None, "", "\n \t", "É" * 30 + "AB", "A# b", "x " * 100_000]
    for _ in range(200):
        text = " ".join(rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(rng.choice([20, 49, 50, 51, 80])))
        texts.append(text.upper() if rng.random() < 0.2 else text + rng.choice(["", "", " & co"]))
    rows = [(rng.choice([None, "", "web", "news", "news"]), i, rng.choice(texts)) for i in range(300)]
    rows += [("web", 7, "repeated id"), ("web", None, "no id"), ("web", None, "no id")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)] + [(4, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], "source string, doc_id long, text string, part string, failed int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = interactions.filter_interactions(interactions.document_failures(docs), known).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == expected(rows, labels)
    assert interactions.filter_interactions(interactions.document_failures(docs.limit(0)), known).count() == 0


def test_sorted_lists():
    rng = np.random.default_rng(9)
    for sizes in [(0, 0), (0, 5), (5, 0), (3, 60), (60, 3), (40, 40)]:
        one, other = (np.unique(rng.integers(0, 80, n)) for n in sizes)
        assert interactions.missing_from(one, other).tolist() == np.setdiff1d(one, other).tolist()
        assert interactions.merged(one, other).tolist() == np.union1d(one, other).tolist()

"""Near-dedup of shingle sets against a comparison of all pairs, on texts made up for the test."""

import random

import numpy as np
import pytest

from transitlens.llm import hyperminhash

SCHEMA = "doc_id long, text string, node string, `group` int, size int"


def shingles(text):
    w = (text or "").encode().lower().split()
    return {b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    out = [None, "", " \n\t", "One", "one", "one two", "one two three", "ONE two\x0bthree", " ".join(f"v{i}" for i in range(40_000))]
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(150)] = f"x{rng.randrange(50)}"
        out.append(" ".join(copy))
    for size in range(4, 30):
        short = [f"s{size}x{i}" for i in range(size)]
        out += [" ".join(short), " ".join([*short, "more"]), " ".join(short)]
    return out


@pytest.mark.parametrize("group_rows", [2048, 16])
def test_matches_all_pairs(spark, texts, group_rows):
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in hyperminhash.near_duplicates(docs, group_rows=group_rows).collect()}
    sets = [shingles(t) for t in texts]
    near = [[a == b or (bool(x) and 100 * len(x & y) >= 85 * len(x | y)) for b, y in enumerate(sets)] for a, x in enumerate(sets)]
    group, before = np.arange(len(texts)), None
    while before is None or (group != before).any():
        before, group = group, np.where(near, group, len(texts)).min(axis=1)
    assert [rows[i].component_id for i in range(len(texts))] == group.tolist()
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].kept for i in range(len(texts))] == (group == np.arange(len(texts))).tolist()


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "only here"), (7, None)],
                                 "doc_id long, text string")
    rows = sorted(hyperminhash.near_duplicates(docs).collect(), key=str)
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [
        ("5", "5", True), ("5", "5", True), ("7", "7", True), ("None", "5", False), ("None", "None", False)]
    assert hyperminhash.near_duplicates(docs.limit(0)).count() == 0


def test_estimates_allow_for_chance_collisions():
    rng = np.random.default_rng(6)
    errors = []
    for share in (0.0, 0.3, 0.85):
        for _ in range(40):
            common = rng.integers(0, 2 ** 63, int(2000 * share), dtype=np.uint64)
            one, other = (hyperminhash.registers(np.concatenate([common, rng.integers(0, 2 ** 63, 2000 - len(common), dtype=np.uint64)]))
                          for _ in range(2))
            exact = len(common) / (4000 - len(common))
            errors.append(hyperminhash.estimate(one, other[None], 2000, np.array([2000]))[0][0] - exact)
    assert abs(np.mean(errors)) < 0.02 and np.max(np.abs(errors)) < 0.2

"""The stages of the corpus pipeline on odd input.

All texts, numbers and addresses here are made up for the test.
"""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from transitlens.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture
def corpus(spark, scratch):
    """Writes the tables of a corpus and gives their folder."""
    def write(docs, labels=(), items=()):
        frame(spark, docs).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch
    return write


def kept(stage, spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = stage(spark, docs, root)
    assert out.columns == docs.columns
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in out.collect())


def test_quality_keeps_all_without_labels_and_judges_rows_without_id(spark, corpus):
    rng = random.Random(1)
    rows = [(i, prose(rng, 40) if i % 2 else " ".join(["junk"] * 40)) for i in range(200)]
    odd = [(None, " ".join(["junk"] * 40)), (None, prose(rng, 40))]
    root = corpus(rows + odd, [(i, i % 2, 0) for i in range(200)])
    assert kept(corpus_pipeline.good_quality, spark, root) == sorted([r for r in rows if r[0] % 2] + [(-1, odd[1][1])])


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, None, 0)], [(99, 0, 0), (0, 1, 0)]])
def test_nothing_to_learn_from_keeps_every_document(spark, corpus, labels):
    rows = [(0, "some text"), (1, ""), (2, None), (None, "more")]
    assert len(kept(corpus_pipeline.good_quality, spark, corpus(rows, labels))) == 4


def test_one_document_of_each_group_stays(spark, corpus):
    rng = random.Random(2)
    one, other, third = (prose(rng, 60) for _ in range(3))
    rows = [(3, one), (5, one), (5, one), (7, other), (7, other), (None, one), (None, third)]
    assert kept(corpus_pipeline.one_of_each, spark, corpus(rows)) == [(-1, third), (3, one), (7, other)]


def test_benchmark_passages_go_in_rows_without_id_too(spark, corpus):
    rng = random.Random(3)
    item, clean = prose(rng, 20), prose(rng, 80)
    rows = [(1, f"{clean} {item}"), (2, clean), (None, item), (None, clean), (4, None)]
    assert kept(corpus_pipeline.without_benchmarks, spark, corpus(rows, (), [(1, item)])) == [(-1, clean), (2, clean), (4, "")]


def test_private_data_is_replaced_and_columns_stay(spark, corpus):
    root = corpus([(1, "mail a.b@c.example.org now"), (2, None), (None, "card 4111 1111 1111 1111.")])
    assert kept(corpus_pipeline.without_private_data, spark, root) == [(-1, "card <CARD>."), (1, "mail <EMAIL> now"), (2, "")]


def test_all_stages_on_an_empty_and_a_small_corpus(spark, corpus):
    rng = random.Random(4)
    text = prose(rng, 3000)
    root = corpus([(1, text), (2, text)], (), [(1, prose(rng, 20))])
    rows = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in rows} == {1} and sum(r.length for r in rows) == rows[0].doc_tokens
    assert corpus_pipeline.packed(spark, frame(spark, []), root).count() == 0


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 1_000_000, "a" + " \n" * 500_000 + "b"])
def test_long_runs_of_blanks_are_packed(spark, text):
    from tokenizers import Tokenizer

    rows = sorted(packing.pack(frame(spark, [(1, text)]), packing.read_tokenizer()).collect(), key=lambda r: r.start)
    ids = np.frombuffer(b"".join(r.ids for r in rows), "<u4")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]

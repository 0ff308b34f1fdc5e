"""Licence scan: a trained paragraph classifier, confirmed against templates.

A sparse logistic regression over word pairs and single words tells licence
families from ordinary paragraphs.  It learns from the notices below and from
ordinary paragraphs of the corpus.  The model is sparse: a paragraph without any
of the words that speak for a licence is ordinary and needs no scoring.  A paragraph that the model
takes for a notice is compared with the templates of its family; one that is
unsure, or like no template, is reported as ``unknown``.  A notice may be
wrapped over several lines, so runs of adjacent lines are judged like single ones.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import json
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual notices of common licences, by SPDX-like family.
NOTICES = {
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.", "Licensed under the AGPL.",
             "Released under the AGPL version 3 license.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
             "License, or (at your option) any later version."],
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License.",
               "This project is released under the Apache 2.0 license."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Released under the BSD 3-Clause License.", "Licensed under the BSD license."],
    "CC-BY": ["Licensed under CC BY 4.0.", "Licensed under CC BY 3.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC 3.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC-SA 3.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                    "International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "Licensed under CC BY-SA 3.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "Text is available under the Creative Commons Attribution-ShareAlike License."],
    "Copyright": ["All rights reserved.", "Copyright (c)", "Copyright (c) by the authors. All rights reserved."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
            "(at your option) any later version.",
            "Released under the GPL version 3 license.", "Licensed under the GPL."],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3.", "Licensed under the LGPL.",
             "Released under the LGPL version 3 license.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
             "License, or (at your option) any later version."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License 2.0."],
    # How licences without a family of their own are usually worded.
    "unknown": ["Distributed under the terms of the license in the file LICENSE.", "Licensed under the ISC license.",
                "Distributed under the Boost Software License, Version 1.0.", "This software is in the public domain.",
                "Licensed under the Eclipse Public License 2.0.", "Proprietary and confidential.",
                "Permission to use, copy, modify, and distribute this software for any purpose is hereby granted.",
                "No part of this publication may be reproduced without the written permission of the publisher."],
}
UNKNOWN = "unknown"
ORDINARY = "none"
# Notices with fewer words only name a licence.
_SHORT = 12
# Words of notices that any text has; a line with no others begins no notice.
_EVERYDAY = set("a all and any are as at available be by c can charge deal files following for forms from general in is it "
                "later may met no of or part person provided text that the this to under use with without work written you "
                "0 1 2 3 4".split())
_LONGEST = max(len(re.findall(r"\w+", text)) for texts in NOTICES.values() for text in texts)
_NOTICE_WORDS = "licen|copyright|rights reserved|public domain|proprietary|permission|redistribut"
# Everyday sentences with words that notices use.
_NEAR_MISSES = [
    "The driver must carry a licence at all times.", "This work was released under great pressure.",
    "The general public was free to use the hall.", "He had permission to copy the software to his machine.",
    "The version of the story that he told was free of detail.", "Under the terms of the treaty they had to leave.",
    "All the seats on the train were reserved.", "The copyright of a book ends many years after its author has died.",
    "They fought for the rights of all.", "The software was distributed to every part of the public.",
]


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(F.lower(F.col(text) if isinstance(text, str) else text), r"[^\p{L}\p{N}]+"), "")


def _grams(words: Column) -> Column:
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                        lambda w, i: F.concat_ws(" ", F.get(words, i), w))
    return F.array_distinct(F.concat(words, pairs))


def _rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small constant table."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def templates(spark: SparkSession) -> DataFrame:
    """``family, template_grams`` of every notice."""
    rows = [{"family": family, "text": text} for family, texts in NOTICES.items() for text in texts]
    return _rows(spark, rows, "family:string,text:string").select("family", _grams(_words("text")).alias("template_grams"))


def nameless() -> list[str]:
    """Short notices without the words that only their own family uses, as licences that are not listed read."""
    used = {family: set(re.findall(r"\w+", " ".join(texts).lower())) for family, texts in NOTICES.items()}
    out = set()
    for family in NOTICES.keys() - {UNKNOWN, "Copyright"}:
        own = used[family].difference(*(words for other, words in used.items() if other != family))
        for text in NOTICES[family]:
            words = re.findall(r"\w+", text.lower())
            if len(words) < _SHORT and own & set(words):
                out.add(" ".join("other" if w in own else w for w in words))
    return sorted(out)


def train(ordinary: DataFrame, penalty: float = 0.002) -> tuple[dict[str, float], list[dict]]:
    """The score of each class for a paragraph without known words, and the weights per word or pair.

    ``ordinary`` has a ``text`` column of ordinary paragraphs; it must be small.
    """
    spark = ordinary.sparkSession
    names = [ORDINARY, *NOTICES]
    unlisted = _rows(spark, [{"text": t} for t in nameless()], "text:string").select(F.lit(UNKNOWN), _grams(_words("text")))
    known = templates(spark).union(unlisted).toDF("family", "grams").withColumn("weight", F.lit(20.0))
    near = _rows(spark, [{"text": t} for t in _NEAR_MISSES], "text:string").withColumn("weight", F.lit(5.0))
    plain = (ordinary.select("text", F.lit(1.0).alias("weight")).unionByName(near)
             .select(F.lit(ORDINARY).alias("family"), _grams(_words("text")).alias("grams"), "weight"))
    rows = known.unionByName(plain).withColumn(
        "label", F.array_position(F.array(*map(F.lit, names)), F.col("family")).cast("double") - 1).repartition(1).cache()
    # The words and pairs of the notices are the features; ordinary text has no end of others.
    vectors = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(rows.where(F.col("family") != ORDINARY))
    model = LogisticRegression(weightCol="weight", family="multinomial", elasticNetParam=1.0, regParam=penalty,
                               standardization=False, maxIter=100).fit(vectors.transform(rows))
    rows.unpersist()
    matrix = model.coefficientMatrix.toArray()
    weights = [{"gram": gram, "w": [round(float(x), 5) for x in matrix[:, j]]}
               for j, gram in enumerate(vectors.vocabulary) if abs(matrix[:, j]).max() > 1e-4]
    return dict(zip(names, map(float, model.interceptVector), strict=True)), weights


def scan_licences(docs: DataFrame, sure: float = 0.5, alike: float = 0.5, ordinary_paragraphs: int = 2000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, paragraph, family, probability, likeness, text`` of each licence notice found.

    Paragraphs are the lines of a text, numbered from 0.  A notice that is wrapped
    over adjacent lines is one result, with the number of its first line and the
    text of all.  ``probability`` is the model's for the family; ``likeness`` is the
    share of a template's words and pairs that the notice has, for the best template
    of that family.  A notice that the model does not take for ordinary is ``unknown``
    if its best family is below ``sure`` or its likeness below ``alike``; adjacent unknown lines are one result.  Null and
    empty texts have no paragraphs; rows with equal ids and texts give one result each
    notice.  About ``ordinary_paragraphs`` corpus paragraphs without the usual
    words of notices teach the model what is ordinary.
    """
    spark = docs.sparkSession
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    total = picked.count()
    share = F.pmod(F.xxhash64(F.lit("ordinary"), "doc_id", "text"), F.lit(1_000_000)) / 1e6
    ordinary = (picked.where(share < ordinary_paragraphs / max(1, total))
                .select(F.split("text", "\n").alias("lines"))
                .select(F.get("lines", F.pmod(F.xxhash64("lines"), F.size("lines")).cast("int")).alias("text"))
                .where(f"text != '' AND NOT lower(text) RLIKE '{_NOTICE_WORDS}'")
                .select(F.array_join(F.slice(F.split("text", " "), 1, 200), " ").alias("text")))
    start, weights = train(ordinary)
    if not weights:
        raise ValueError("the licence classifier found no words to tell notices by")
    names = list(start)
    table = _rows(spark, weights, "gram:string,w:array<double>")

    # Each gram that speaks for a licence brings its longest word; no such word, no licence.
    clues = sorted({max(w["gram"].split(), key=len) for w in weights if max(w["w"][1:]) > w["w"][0]} - _EVERYDAY)
    key = ["doc_id", "source", "paragraph", "n_lines", "text"]
    grams = _runs(picked, clues).select(*key, F.explode(_grams(_words("text"))).alias("gram"))
    scores = (grams.join(F.broadcast(table), "gram").groupBy(*key, "gram").agg(F.first("w").alias("w"))
              .groupBy(*key)
              .agg(F.array(*[F.sum(F.col("w")[i]) + F.lit(start[n]) for i, n in enumerate(names)]).alias("scores")))
    odds = F.transform("scores", lambda x: F.exp(x - F.array_max("scores")))
    shares = F.transform("odds", lambda x: x / F.aggregate("odds", F.lit(0.0), lambda total, y: total + y))
    best = F.array_max(F.transform(F.slice("shares", 2, len(names) - 1), lambda p, i: F.struct(
        p.alias("probability"), F.get(F.array(*map(F.lit, names[1:])), i).alias("family"))))
    notices = (scores.withColumn("odds", odds).withColumn("shares", shares).where(F.col("shares")[0] < 0.5)
               .select(*key, best.alias("best"), _grams(_words("text")).alias("grams")))
    common = F.size(F.array_intersect("grams", "template_grams"))
    ratio = common / F.size("template_grams")
    judged = (notices.join(F.broadcast(templates(spark)), F.col("best.family") == F.col("family"))
              .groupBy(*key, "best").agg(F.max(ratio).alias("likeness"),
                                         F.max(F.when(ratio >= alike, common).otherwise(0)).alias("common")))
    confirmed = (F.col("best.probability") >= sure) & (F.col("likeness") >= alike)
    return _separate(judged.withColumn("family", F.when(confirmed, F.col("best.family")).otherwise(UNKNOWN)))


def _runs(picked: DataFrame, clues: list[str]) -> DataFrame:
    """Each line with a clue, alone and with the lines after it.

    A run ends before a line without words, or when it has as many words as the longest notice.
    """
    clue = F.array(*map(F.lit, clues))
    lines = picked.select("doc_id", F.xxhash64("text").alias("source"), F.split("text", "\n").alias("lines"))
    begun = lines.select("doc_id", "source", F.explode(F.filter(F.transform("lines", lambda line, i: F.when(
        F.arrays_overlap(_words(line), clue),
        F.struct(i.alias("paragraph"), F.slice("lines", i + 1, _LONGEST).alias("run")))), lambda x: x.isNotNull())).alias("b"))
    sized = begun.select("doc_id", "source", "b.*", F.transform("b.run", lambda line: F.size(_words(line))).alias("sizes"))
    n = F.col("n_lines")
    before = F.aggregate(F.slice("sizes", 1, n - 1), F.lit(0), lambda a, b: a + b)
    return (sized.withColumn("n_lines", F.explode(F.sequence(F.lit(1), F.size("run"))))
            .where((before < _LONGEST) & ~F.array_contains(F.slice("sizes", 1, n), 0))
            .select("doc_id", "source", "paragraph", "n_lines", F.array_join(F.slice("run", 1, n), "\n").alias("text")))


def _separate(judged: DataFrame) -> DataFrame:
    """Of runs that share lines, the one that has most of a notice in the fewest lines."""
    rank = F.struct((F.col("family") == UNKNOWN).alias("unknown"), (-F.col("common")).alias("missing"), "n_lines",
                    (-F.col("paragraph")).alias("late"), "paragraph", "family", F.col("best.probability").alias("probability"),
                    "likeness", "text")

    def apart(kept: Column, x: Column) -> Column:
        shared = F.exists(kept, lambda y: (y["paragraph"] < x["paragraph"] + x["n_lines"])
                          & (x["paragraph"] < y["paragraph"] + y["n_lines"]))
        return F.when(shared, kept).otherwise(F.concat(kept, F.array(x)))

    found = judged.groupBy("doc_id", "source").agg(F.array_sort(F.collect_list(rank)).alias("runs"))
    kept = found.select("doc_id", F.aggregate("runs", F.filter("runs", lambda x: F.lit(False)), apart).alias("kept"))
    first = F.filter("kept", lambda x: ~(x["unknown"] & F.exists("kept", lambda y: y["unknown"] & (
        y["paragraph"] + y["n_lines"] == x["paragraph"]))))
    return (kept.select("doc_id", F.explode(first).alias("n"))
            .select("doc_id", "n.paragraph", "n.family", "n.probability", "n.likeness", "n.text"))

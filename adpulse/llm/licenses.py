"""Finding licence notices in documents with a trained paragraph classifier.

Each licence family has a few notices as they commonly stand in files. A logistic
regression over word n-grams learns to tell the families' notices, whole and in
part, from ordinary paragraphs, which are the class "none". Two checks keep
ordinary text out. The least probability for a family is set on ordinary
paragraphs that the classifier didn't learn from. And a paragraph must share
enough of its words' order with one of the family's notices.

The classifier's features are sparse: only n-grams with a telling word count, any
word of the notices but for function words. A paragraph of more than three words
that shares enough with a notice also has one of its pairs of neighbouring words. So
paragraphs without a telling word, and longer ones without such a pair, are "none" and
need no further look. Words and pairs come from the notices alone: a notice that many
documents carry is found like a rare one.

Only Spark's own functions and its machine-learning library touch the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.tables import keep

NONE = "none"
FEATURES = 1 << 13
SAMPLE_DOCUMENTS = 2000
LEAST_SHARED = 0.6
LEAST_PROBABILITY = 0.5

#: Common notices of each licence family; numbers stand for any number.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0"),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT"),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU General Public License, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-only"),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0"),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}

#: Words of the notices that any text uses.
FUNCTION_WORDS = ("a", "and", "any", "are", "as", "by", "can", "for", "in", "is", "it", "may", "not", "of", "or", "that",
                  "the", "this", "to", "under", "with", "without", "you")


def _words(text: Column) -> Column:
    """Lower-cased words, any number as 0."""
    plain = F.regexp_replace(F.lower(text), r"[0-9]+([.][0-9]+)*", "0")
    return F.filter(F.split(plain, r"[^\p{L}\p{M}0]+"), lambda w: w != "")


def _grams(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: F.contains(p, F.lit(" "))))


def _list(words) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def _telling(grams: Column, telling: tuple[str, ...]) -> Column:
    """The n-grams with a telling word."""
    return F.filter(grams, lambda g: F.arrays_overlap(F.split(g, " "), _list(telling)))


def _with_telling_words(rows: DataFrame, telling: tuple[str, ...], text: str) -> DataFrame:
    """Rows whose text holds a telling word anywhere."""
    return rows.where(F.arrays_overlap(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), _list(telling)))


def _may_be_notice(grams: Column, telling: tuple[str, ...], pairs: tuple[str, ...]) -> Column:
    """Whether n-grams hold a telling pair, or are those of three words at most with a telling one."""
    return F.arrays_overlap(grams, _list(pairs)) | ((F.size(grams) <= 5) & F.arrays_overlap(grams, _list(telling)))


def paragraphs(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, paragraph, text) of every line with a letter; ``paragraph`` counts all lines from 0."""
    lines = documents.select(F.col(key).alias("key"), F.posexplode(F.split(F.col(text), "\n")).alias("paragraph", "text"))
    return lines.where(F.col("text").rlike(r"\p{L}"))


@dataclass(frozen=True)
class NoticeModel:
    """A fitted classifier, its classes in order, the telling words and pairs and the least probability of a notice."""

    stages: PipelineModel
    classes: tuple[str, ...]
    telling: tuple[str, ...]
    pairs: tuple[str, ...]
    least: float

    def best(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``grams``) with the likeliest family and its probability."""
        known = rows.withColumn("known", _telling(F.col("grams"), self.telling))
        scored = self.stages.transform(known).withColumn("chances", vector_to_array("probability"))
        families = F.array(*[F.struct(F.col("chances")[i].alias("probability"), F.lit(name).alias("family"))
                             for i, name in enumerate(self.classes) if name != NONE])
        return scored.withColumn("best", F.array_max(families)).select(*rows.columns, "best.family", "best.probability")


def _shared(grams: Column, families: Column) -> Column:
    """The largest share of n-grams in common with one of the family's notices, of the shorter of the two."""
    count = lambda a: F.size(F.array_distinct(a))
    known = F.array(*[F.struct(F.lit(name).alias("family"), _grams(_words(F.lit(notice))).alias("grams"))
                      for name, notices in NOTICES.items() for notice in notices])
    shares = F.transform(known, lambda n: F.when(n["family"] == families, F.size(F.array_intersect(
        grams, n["grams"])) / F.greatest(F.lit(1), F.least(count(grams), count(n["grams"])))).otherwise(0.0))
    return F.array_max(shares)


def _examples(spark: SparkSession) -> DataFrame:
    """(family, text): the notices, each whole and from and up to each third of its words."""
    rows = []
    for family, notices in NOTICES.items():
        for notice in notices:
            words = notice.split()
            cuts = [len(words) * i // 3 for i in range(4)] if len(words) > 12 else [0, len(words)]
            rows += [(family, " ".join(words[a:b])) for a in cuts for b in cuts if a < b]
    return spark.createDataFrame(rows, "family string, text string")


def learn_notices(documents: DataFrame, text: str = "text", key: str = "doc_id",
                  sample_documents: int = SAMPLE_DOCUMENTS) -> NoticeModel:
    """Learn from the notices and from the paragraphs of about ``sample_documents`` random documents.

    Half of the paragraphs are learned as ordinary text, but for those that are
    close to a notice; on the other half the least probability is set, above
    that of all of them.
    """
    spark = documents.sparkSession
    rows = documents.select(key).count()
    sample = keep(documents.select(F.col(key).alias("key"), F.col(text).alias("text")).sample(
        min(1.0, sample_documents / max(rows, 1)), seed=2), "licence-sample")
    examples = _examples(spark).select("family", _words(F.col("text")).alias("words"))
    wording = {r["gram"] for r in examples.select(F.explode(_grams(F.col("words"))).alias("gram")).distinct().collect()}
    telling = tuple(sorted(w for w in wording if " " not in w and len(w) > 1 and w not in FUNCTION_WORDS))
    pairs = tuple(sorted(g for g in wording if " " in g and not set(telling).isdisjoint(g.split())))
    plain = paragraphs(sample, "text", "key").withColumn("grams", _grams(_words(F.col("text"))))
    # Only the few paragraphs that may be notices are compared with them.
    close = F.when(_may_be_notice(F.col("grams"), telling, pairs), F.greatest(
        *[_shared(F.col("grams"), F.lit(name)) for name in NOTICES]) >= LEAST_SHARED).otherwise(False)
    plain = keep(plain.where(~close).select(F.lit(NONE).alias("family"), "grams", (
        F.xxhash64("text") % 2 == 0).alias("learned")), "ordinary-paragraphs")
    learned = examples.select("family", _grams(F.col("words")).alias("grams")).unionByName(
        plain.where("learned").select("family", "grams")).withColumn("known", _telling(F.col("grams"), telling))
    # Notices are few: both kinds weigh the same in all.
    counts = {r["kind"]: r["n"] for r in learned.groupBy((F.col("family") == NONE).alias("kind")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    weight = F.when(F.col("family") == NONE, 1.0 / counts.get(True, 1)).otherwise(1.0 / counts[False])
    indexer = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc")
    model = LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight", family="multinomial",
                               regParam=1e-4, maxIter=30)
    fitted = Pipeline(stages=[indexer, HashingTF(numFeatures=FEATURES, binary=True, inputCol="known",
                                                 outputCol="features"), model]).fit(learned.withColumn("weight", weight))
    found = NoticeModel(PipelineModel(fitted.stages[1:]), tuple(fitted.stages[0].labels), telling, pairs, LEAST_PROBABILITY)
    highest = found.best(plain.where(~F.col("learned"))).agg(F.max("probability")).first()[0]
    return NoticeModel(found.stages, found.classes, telling, pairs, min(0.95, max(LEAST_PROBABILITY, highest or 0.0)))


def find_notices(documents: DataFrame, model: NoticeModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, paragraph, family, probability, shared, notice) for each licence notice in whole documents.

    ``notice`` is the paragraph's text, ``shared`` how much of it, or of the
    known notice if that is shorter, they have in common. Null and empty texts
    have no notices. Repeated rows each give theirs.
    """
    lines = paragraphs(_with_telling_words(documents, model.telling, text), text, key)
    # Exploding a list of one element works the n-grams out once: filters on them stay above it.
    grams = _with_telling_words(lines, model.telling, "text").withColumn("grams", F.explode(F.array(_grams(_words(F.col("text"))))))
    # The few candidates and their scores are written, so no filter repeats the classifier.
    candidates = keep(grams.where(_may_be_notice(F.col("grams"), model.telling, model.pairs)), "licence-candidates")
    likely = keep(model.best(candidates), "licence-scores").where(F.col("probability") > model.least)
    confirmed = likely.withColumn("shared", _shared(F.col("grams"), F.col("family")))
    return confirmed.where(F.col("shared") >= LEAST_SHARED).select(
        F.col("key").alias(key), "paragraph", "family", "probability", "shared", F.col("text").alias("notice"))

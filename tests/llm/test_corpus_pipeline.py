"""What each stage from collected documents to token files keeps and drops, on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.helpers import write_tables
from tests.llm.test_documents import documents, prose

LETTERLESS, COPY, LEAKED, EMPTY = 60, 61, 62, 63


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch_dir):
    rng = random.Random(1)
    langs = ["aa" if i % 3 else "bb" for i in range(60)]
    texts = [prose(rng, x, 60) for x in langs]
    item = " ".join(f"question{i}" for i in range(12))
    texts += ["12 345 6.", texts[5], f"{texts[7][:150]} {item} {prose(rng, 'aa', 40)}", None]
    docs = documents(spark, texts, langs + [None, "aa", "aa", None]).withColumnRenamed("key", "guess")
    write_tables(spark, scratch_dir, {"documents": docs, "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")})
    left = set(range(64))
    dropped = {"language identification": {LETTERLESS, EMPTY}, "near-duplicate removal": {COPY}, "benchmark decontamination": {LEAKED}}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.keep(stage(spark, docs, scratch_dir), "stage")
        left -= dropped.get(name, set())
        assert {r.doc_id for r in docs.select("doc_id").collect()} == left, name
        if name != "token files":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "guess"], name
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == left


def test_no_documents_give_no_tokens(spark, scratch_dir):
    write_tables(spark, scratch_dir, {"documents": documents(spark, ["x"]).limit(0),
                                      "benchmark": spark.createDataFrame([], "item_id long, text string")})
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0

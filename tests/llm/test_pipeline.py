"""The whole pipeline over made-up documents: each one is accounted for."""

import random

import corpus_pipeline
import pytest
from test_corpus import frame


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(2)
    words = {"en": "the of and river stone window garden winter".split(), "es": "el de y río piedra ventana jardín invierno".split()}

    def text(lang, n):
        return " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "ly", "a"]) for _ in range(n))

    clean = [(i, text("en" if i % 2 else "es", 60 + i), "en" if i % 2 else "es", "web") for i in range(60)]
    item = text("en", 30)
    odd = [
        (100, clean[7][1] + " ", "en", "web"),  # a copy of document 7
        (101, clean[8][1].replace(" ", "\n", 3), "es", "web"),  # a near copy of document 8
        (102, "12 345 ... 6", None, "web"),  # in no language
        (103, None, None, "web"),
        (104, text("en", 20) + " " + item + " " + text("en", 20), "en", "web"),  # holds a benchmark item
    ]
    frame(spark, clean + odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_document_is_accounted_for(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "language identification", "near-duplicate removal", "benchmark decontamination", "source mixing", "token files"]
    kept = sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect())
    assert kept == list(range(60))  # one source, so every clean document is taken once

"""The stages of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _row string"
ITEM = "which of these four rivers runs past the old mill before it reaches the sea near the harbour of stone"


def sentence(rng: random.Random) -> str:
    return " ".join("".join(rng.choices(["ri", "ver", "mill", "sto", "ne", "boat", "rain", "har"], k=rng.randint(1, 4))) for _ in range(40))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    texts = [sentence(rng) for _ in range(60)]
    rows = [(i, text, "en", f"s{i % 3}", len(text), "mine", "own") for i, text in enumerate(texts)]
    rows += [(None, sentence(rng), "en", None, 1, None, None) for _ in range(3)]  # without an id
    rows += [(5, sentence(rng), "en", "s1", 1, None, None), (6, texts[7], "en", "s1", 1, None, None), rows[8]]  # ids that repeat
    rows += [(100, None, None, None, None, None, None), (101, "", "en", "s1", 0, None, None), (None, f"{texts[9]} {ITEM} {texts[10]}", "en", "s1", 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_rows_and_columns(spark, data_dir, documents):
    stages = dict(corpus_pipeline.STAGES)
    docs = stages["language identification"](spark, documents, data_dir)
    assert docs.schema.names == documents.schema.names and docs.count() == documents.count() - 2
    assert {row["score"] for row in docs.collect()} == {"mine", None}
    docs = stages["near-duplicates"](spark, docs, data_dir)
    kept = docs.collect()
    assert docs.columns == documents.columns and len({row["text"] for row in kept}) == len(kept) == 65
    docs = stages["benchmark decontamination"](spark, docs, data_dir)
    assert docs.columns == documents.columns and docs.count() == 64
    assert docs.where("doc_id IS NULL").count() == 3
    mixed = stages["source mix"](spark, docs, data_dir)
    assert mixed.columns == documents.columns
    assert {row["text"] for row in mixed.collect()} <= {row["text"] for row in docs.collect()}
    assert abs(mixed.count() - 1.5 * 64) < 5


def test_stages_of_an_empty_table(spark, data_dir, documents):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents.limit(0), data_dir).count() == 0

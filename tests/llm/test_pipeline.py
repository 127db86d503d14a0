"""Each stage of the corpus pipeline on made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_spans string, id long, score string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioubcdfgst", k=draw.randint(3, 7))) for _ in range(n))


PASSAGE, ITEM = words(1, 60), words(2, 20)
TEXTS = {
    1: words(11, 80),
    2: words(11, 80),
    3: words(13, 50) + " " + PASSAGE + " " + words(14, 50),
    4: words(15, 50) + " " + PASSAGE + "é " + words(16, 50),
    5: words(17, 50) + " " + ITEM + " " + words(18, 50),
    6: "",
    7: None,
    8: words(19, 40_000),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (3, 1, 0), (5, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def documents(spark):
    rows = [(i, text, "xx", None, len(text or ""), "mine", f"n{i}", -i, "s") for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA)


def after(spark, tables, stage, docs=None):
    docs = documents(spark) if docs is None else docs
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    assert all((r.kept, r.n_spans, r.id, r.score) == ("mine", f"n{i}", -i, "s") for i, r in rows.items())
    assert stage(spark, docs.limit(0), tables).count() == 0
    return {i: r.text for i, r in rows.items()}


def test_copies_go_but_one(spark, tables):
    # Texts without words are copies of each other.
    assert after(spark, tables, pipeline.drop_copies) == {i: text for i, text in TEXTS.items() if i not in (2, 7)}


def test_repeated_passages_are_cut(spark, tables):
    found = after(spark, tables, pipeline.cut_repeats)
    assert found.keys() == TEXTS.keys() and PASSAGE not in found[3] + found[4]
    assert found[1] == found[2] == "" and all(found[i] == TEXTS[i] for i in (5, 6, 7, 8))
    assert found[3].startswith(words(13, 50)) and found[4].endswith(words(16, 50)) and "é" in found[4]


def test_benchmark_leaks_go(spark, tables):
    assert after(spark, tables, pipeline.drop_benchmark_leaks) == {i: text for i, text in TEXTS.items() if i != 5}


def test_clean_documents_pass_the_toxicity_stage(spark, tables):
    assert after(spark, tables, pipeline.drop_toxic) == TEXTS


def test_whole_run(spark, tables):
    rows = {r.doc_id: r.token_ids for r in pipeline.run(spark, tables).collect()}
    assert rows.keys() == TEXTS.keys() - {2, 5, 7} and rows[6] == [] and len(rows[8]) > 40_000

"""The training-text pipeline on small made-up tables with planted cases."""

import os
import random

import pytest

import corpus_pipeline
from tessera.llm import jobs, tokens
from tessera.sources import read_table

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ten", "sur", "vel") for b in ("ra", "nod", "ist", "um", "eph", "ol", "ware", "ick")]
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the stages use themselves.
CLASHING = ", leaked string, keeper string, component_id string, pii_spans string, row string"
needs_model = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")


@pytest.fixture(scope="module")
def good():
    rng = random.Random(11)
    return lambda n=None: " ".join(rng.choices(WORDS, k=n or rng.randint(20, 200)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, good):
    """Good documents 0 to 299, repetitive ones 300 to 449, and one planted case each from 1000."""
    item, rng = good(30), random.Random(12)
    texts = {i: good() for i in range(300)} | {300 + i: " ".join([good(6)] * rng.randint(4, 30)) for i in range(150)}
    texts |= {1000: texts[0], 1001: f"{good()} {item} {good()}", 1002: f"{good()} jo@example.org {good()}", 1003: None, 1004: ""}
    rows = [(i, t, None if i % 7 == 0 else "en", "hot", len(t or "")) for i, t in texts.items()]
    rows += [(None, good(), None, None, None), rows[5], rows[5]]
    tables = {"documents": ([(*row, *["x"] * 5) for row in rows], COLUMNS + CLASHING),
              "labels": ([(i, int(i < 300)) for i in texts if i < 1000], "doc_id bigint, quality int"),
              "benchmark": ([(1, item), (2, None)], "item_id bigint, text string")}
    path = str(tmp_path_factory.mktemp("tables"))
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@needs_model
def test_planted_cases_are_caught_and_clean_documents_stay(spark, folder):
    good_ids = {r.doc_id for r in corpus_pipeline.keep_good(spark, read_table(spark, folder, "documents"), folder).select("doc_id").collect()}
    assert {1000, 1001, 1002} <= good_ids  # the copy and the leak are left to their own stages
    found = corpus_pipeline.run(spark, folder)
    model = tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    texts = {r.doc_id: r.text for r in tokens.decode(found, model).collect()}
    assert found.count() == len(texts) and None in texts  # repeated rows are one document
    assert not texts.keys() & {*range(300, 450), 1000, 1001}
    assert len(texts.keys() & set(range(300))) > 290
    assert "[EMAIL]" in texts[1002] and "jo@" not in texts[1002]


def test_leaks_without_an_id_are_dropped(spark, folder, good):
    item = read_table(spark, folder, "benchmark").where("item_id = 1").first().text
    docs = spark.createDataFrame([(None, f"{good()} {item}"), (None, "clean text"), (None, None), (1, item), (2, "clean text")], "doc_id bigint, text string")
    assert {tuple(r) for r in corpus_pipeline.drop_leaks(spark, docs, folder).collect()} == {(None, "clean text"), (None, None), (2, "clean text")}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_and_take_empty_tables(spark, folder, name, stage):
    docs = read_table(spark, folder, "documents")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert {tuple(row)[5:] for row in kept.collect()} == {("x",) * 5}
    assert stage(spark, docs.limit(0), folder).count() == 0

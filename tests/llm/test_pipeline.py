"""The corpus pipeline over small tables. All texts, labels and test items are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomsweep.llm.staging import read

RNG = random.Random(3)
WORDS = [a + b for a in "ka lo mi ru te bo sa ne".split() for b in "na re si tu da".split()]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n)).capitalize() + "."


CLEAN = {i: prose(80) for i in range(60)}
COPIES = {100 + i: CLEAN[i] + " End." for i in range(20)}  # a near copy each
ITEM = prose(30)
LEAKED = {200 + i: f"{prose(40)} {ITEM} {prose(40)}" for i in range(5)}
POOR = {300 + i: f"$$$ {i} >>> ### " * 30 for i in range(40)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = CLEAN | COPIES | LEAKED | POOR
    rows = [(i, text, "small" if i % 10 == 0 else "large", None) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in POOR)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", ITEM), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_should(spark, tables):
    docs = read(spark, tables, "documents")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        left[name] = [row["doc_id"] for row in docs.select("doc_id").collect()]
    assert set(left["quality classifier"]) == {*CLEAN, *COPIES, *LEAKED}
    # Of a text and its near copy one stays; all others do.
    near = set(left["near copies"])
    assert near - {*COPIES} >= {*LEAKED, *range(20, 60)} and all((i in near) != (100 + i in near) for i in range(20))
    assert set(left["benchmark decontamination"]) == near - {*LEAKED}
    mixed = left["source mixing"]
    assert set(mixed) == near - {*LEAKED} and len(mixed) > len(set(mixed))


def test_whole_run_writes_every_document_that_stays(spark, tables):
    index = corpus_pipeline.run(spark, tables)
    held = {row[0] for row in index.select(F.explode("doc_ids")).collect()}
    assert held >= set(range(20, 60)) and not held & {*LEAKED, *POOR}
    assert len(held) == len(CLEAN)


def test_tables_without_rows(spark, tables, scratch):
    for name in ("documents", "labels", "benchmark"):
        read(spark, tables, name).where(F.lit(False)).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0

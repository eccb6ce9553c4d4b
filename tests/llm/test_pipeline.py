import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltline.llm import simhash
from voltline.session import run_dir
from voltline.sources.tables import read_table

CLASHING = ["row", "leak", "_at", "_row", "at", "doc", "key", "own", "of", "id", "content", "root", "stratum", "kept", "slot", "place", "n_words"]


def prose(seed, words=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklm", k=draw.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, odd_dir):
    """A small data folder: distinct texts, near copies, a benchmark item inside a text, and columns with clashing names."""
    path = run_dir(spark, "test-corpus")
    rows = [(i, prose(i), "en", f"s{i % 3}") for i in range(40)]
    rows += [(40, prose(3), "en", "s0"), (41, prose(50) + " " + prose(99, 30) + " " + prose(51), "en", None), (3, prose(3), "en", "s0"), (42, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    docs.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in CLASHING}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    read_table(spark, odd_dir, "labels").write.parquet(f"{path}/labels.parquet")
    return path


def test_filtering_stages_pass_all_columns_through(spark, folder):
    docs = given = read_table(spark, folder, "documents")
    wanted = {tuple(r) for r in given.collect() if r["doc_id"] < 40}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{run_dir(spark, 'test-stage')}/rows"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == given.columns, name
    rows = [tuple(r) for r in docs.collect()]
    assert len(rows) == 40 and set(rows) == wanted


def test_pipeline_returns_the_tokens_of_what_is_kept(spark, folder):
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(40))
    assert [r["start"] for r in rows] == [sum(q["n_tokens"] for q in rows[:i]) for i in range(40)]
    assert all(len(r["ids"]) == r["n_tokens"] for r in rows)


def test_pipeline_on_odd_and_empty_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    empty = run_dir(spark, "test-empty")
    for name in ("documents", "benchmark", "labels"):
        read_table(spark, odd_dir, name).where("false").write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_one_row_stays_of_each_group(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "x y z"), (None, "x y z"), (7, None), (8, ""), (9, "own text here"), (9, "own other text")]
    found = simhash.first_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(2, "a b c d"), (None, "x y z"), (7, None), (9, "own text here"), (9, "own other text")], key=repr)

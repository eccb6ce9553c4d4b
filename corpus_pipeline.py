"""Training corpus from raw documents: filter, deduplicate, decontaminate, mix, tokenize.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from voltline.llm import decontaminate, mixing, quality, queries, simhash, token_files
from voltline.session import run_dir
from voltline.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return simhash.first_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, laid out file by file and row by row in the order of the mixture."""
    return mixing.in_order(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in the order in which ``docs`` is stored.

    Rows that do not come from files are ordered by id.
    """
    order = ["_metadata.file_name", "_metadata.row_index"]
    try:
        docs.select(*order)
    except AnalysisException:
        order = ["doc_id"]
    folder = f"{run_dir(spark, 'corpus')}/ids"
    token_files.write(token_files.encode(docs, queries.tokenizer_file(), order), folder)
    return token_files.read(spark, folder)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the token ids of the corpus in training order."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{run_dir(spark, name.replace(' ', '-'))}/rows"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

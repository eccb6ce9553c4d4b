"""Catalog entries: naming a table's files so later jobs read it by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_dataset(spark: SparkSession, name: str, path: str, source: str = "parquet") -> DataFrame:
    """Register the files at ``path`` as table ``name``, replacing an earlier entry.

    The entry points at the data without copying or changing it.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source=source)
    return spark.table(name)

"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltline.session import run_dir


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage of results that several outputs reuse, so each is
    computed once and a lost executor recomputes from the written table.
    """
    return write_once(spark, df, run_dir(spark, purpose))


def write_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

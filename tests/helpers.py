"""Test helpers: laying a table out as an ordered folder of files for file streams."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_files(df: DataFrame, order_col: str, n_files: int) -> str:
    """Write ``df`` in ``n_files`` slices of ``order_col``, oldest first; returns a glob of them."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    key = F.unix_micros(F.col(order_col)) if isinstance(df.schema[order_col].dataType, T.TimestampType) else F.col(order_col)
    df = df.withColumn("__k", key)
    bounds = df.approxQuantile("__k", [i / n_files for i in range(1, n_files)], 0.0) if n_files > 1 else []
    edges = [None] + bounds + [None]
    for i in range(n_files):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("__k") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("__k") <= edges[i + 1])
        part.drop("__k").coalesce(1).write.parquet(os.path.join(folder, f"slice-{i:04d}"))
        time.sleep(0.05)
    return os.path.join(folder, "slice-*")


def tables_in_parts(spark: SparkSession, folder: str, *names: str) -> str:
    """A new data folder with some tables of ``folder``, each a folder of three files."""
    copy = tempfile.mkdtemp(prefix="tables-")
    for name in names:
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{copy}/{name}.parquet")
    return copy

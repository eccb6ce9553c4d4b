"""Text files: one record per line in, sharded line files out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the files matching ``pattern`` (a folder or glob) as column ``line``.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; the break itself is not kept.
    """
    return spark.read.text(pattern).select(F.col("value").alias("line"))


def write_text_shards(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row into sharded files under ``path``, replacing it."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)

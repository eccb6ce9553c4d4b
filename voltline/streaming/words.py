"""Streaming word counts per fixed event-time window.

Each micro-batch is counted on its own and written as a partial-count
table ``batch_id=N`` (a replay overwrites its own partition); the result is
the sum of the partials.  No window state is held between batches, so no
line is ever dropped as late, whatever its arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.functions.text import ASCII_WORD, tokens
from voltline.streaming.common import StreamPaths

CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)


def window_word_counts(lines: DataFrame, size: str = "10 seconds", pattern: str = ASCII_WORD) -> DataFrame:
    """Counts per (fixed window, word); rows without event time are left out."""
    words = lines.where(F.col("event_time").isNotNull()).select(
        F.window("event_time", size).alias("w"), F.explode(tokens(F.col("line"), pattern)).alias("word")
    )
    return words.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def start_window_counts(lines: DataFrame, paths: StreamPaths, size: str = "10 seconds"):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = window_word_counts(batch, size).withColumn("batch_id", F.lit(batch_id))
        partial.drop("batch_id").write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{paths.checkpoint}/word-counts")
        .trigger(availableNow=True)
        .start()
    )


def final_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The window counts once every partial table is summed."""
    parts = spark.read.parquet(paths.output)
    return parts.groupBy("window_start", "window_end", "word").agg(F.sum("count").cast("bigint").alias("count"))

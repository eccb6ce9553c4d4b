"""Table export and import: CSV folders and folders of JSON object files."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.session import run_dir, ship_by_value

#: ISO-8601 UTC text with microseconds, e.g. 2026-03-01T10:14:02.123456Z.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line, replacing whatever ``path`` held.

    Timestamps are ISO-8601 UTC text with microseconds; nulls are empty fields.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", ISO_MICROS)
        .option("nullValue", "")
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv_table` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", ISO_MICROS)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def json_objects(text: str) -> list[str] | None:
    """The JSON objects that follow one another in ``text``; None if it holds anything but objects and white space."""

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    decoder, found, at = json.JSONDecoder(parse_constant=refuse), [], 0
    while True:
        while at < len(text) and text[at] in " \t\r\n":
            at += 1
        if at == len(text):
            return found
        try:
            value, end = decoder.raw_decode(text, at)
        except (ValueError, RecursionError):
            return None
        if not isinstance(value, dict):
            return None
        found.append(text[at:end])
        at = end


def read_json_objects(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read a folder of JSON object files with a declared schema; returns ``(rows, rejects)``.

    A file holds any number of objects, one after another, over any number of
    lines.  A file with anything else in it, or with a value that does not fit
    the schema, becomes one reject row with its ``path`` and gives no rows.
    """
    corrupt = "_corrupt_record"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json_objects(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["path", "objects"])

    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    objects = files.mapInArrow(split, "path string, objects array<string>")
    typed = T.StructType([*schema.fields, T.StructField(corrupt, T.StringType(), True)])
    options = {"timestampFormat": ISO_MICROS, "columnNameOfCorruptRecord": corrupt}
    parsed = objects.select("path", F.transform("objects", lambda o: F.from_json(o, typed, options)).alias("rows"))
    # the parse is written once, so rows and rejects never re-read the raw files
    staged = run_dir(spark, "json-import")
    parsed.write.mode("overwrite").parquet(staged)
    raw = spark.read.parquet(staged)
    good = F.coalesce(F.forall("rows", lambda r: r.getField(corrupt).isNull()), F.lit(False))
    rows = raw.where(good).select(F.inline("rows")).select(*schema.fieldNames())
    return rows, raw.where(~good).select("path", F.lit("not valid JSON objects").alias("error"))


ship_by_value(__name__)

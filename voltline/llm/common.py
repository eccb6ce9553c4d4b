"""Column expressions and staging shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.session import delete_own_dir, run_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPACE_CLASS = r"[\x20\x09-\x0D]"


#: Folders of this thread's open ``short_lived`` blocks, the innermost last.
_short_lived: ContextVar[tuple[list[str], ...]] = ContextVar("short_lived", default=())


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete what ``staged`` writes in this block when it ends; tables that ``outlive`` it belong to the block around it, if any."""
    folders: list[str] = []
    outer = _short_lived.set((*_short_lived.get(), folders))
    try:
        yield
    finally:
        _short_lived.reset(outer)
        for folder in folders:
            delete_own_dir(spark, folder)


def staged(df: DataFrame, purpose: str, outlive: bool = False) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The written table cuts the lineage: later steps never repeat the work
    above it, also when an executor is lost.  The shuffle files behind it are
    then of no more use and are cleaned up with the write.
    """
    spark = df.sparkSession
    folder, before = run_dir(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
    path = f"{folder}/rows"
    blocks = _short_lived.get()[:-1] if outlive else _short_lived.get()
    if blocks:
        blocks[-1].append(folder)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE_CLASS + "+")))


def packed(docs: DataFrame, *more: Column) -> DataFrame:
    """Each row whole as ``doc``, its ``key`` and ``more``; ``select("doc.*")`` gives the row back, whatever its columns are called."""
    return docs.select(F.struct("*").alias("doc"), row_key().alias("key"), *more)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Names a row by id and text, so rows that share an id or have none stay apart."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.col(text_col).isNull().alias("none"))

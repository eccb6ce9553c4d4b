"""Token-id files: one ORC row per document with its ids, in a fixed order.

ORC stores the ids with integer run-length encoding in stripes that are read
in parallel.  Row indexes and Bloom filters on the document id let a lookup
skip stripes and row groups without reading their ids.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.session import ship_by_value

ship_by_value(__name__)

SCHEMA = "doc_id long, part int, start_in_part long, n_tokens int, ids array<int>"
#: Documents turned into one output batch.
BATCH = 500
#: Pieces a worker remembers the ids of; about 150 bytes each.
REMEMBERED = 1_000_000
#: White space other than a space or a line feed, and the character that marks pieces.
ODD_SPACE = "\0\t\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Code points below this are Latin, Greek, Cyrillic or their signs.
FAMILIAR = "\u0530"
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: White space next to white space.
WIDE_SPACE = ("  ", " \n", "\n ", "\n\n")


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, then from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class Pieces(dict):
    """Ids of pieces of text (little-endian unsigned 32-bit), encoded when first asked for.

    A piece is a line feed, a word after a space, or, marked by a leading
    zero character, a word at the start of a line.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.space = chr(self.letters[ord(" ")])
        self.raw = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        space, text = ("", piece[1:]) if piece[0] == "\0" else (" ", piece)
        if text.isalpha() and (text.isascii() or max(text) < FAMILIAR):  # one word for the tokenizer, so its model alone gives the ids
            letters = text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
            found = b"".join([self.raw[t.id] for t in self.model.tokenize(self.space + letters if space else letters)])
        elif (word := text.rstrip(PUNCTUATION)) != text and word.isalpha():  # punctuation after a word is a piece of its own
            found = self[piece[: len(word) - len(text)]] + self[f"\0{text[len(word):]}"]
        else:
            found = self.whole(piece if piece == "\n" else space + text)
        self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.

        A byte-level tokenizer never joins characters across a single space or
        line feed between two words, so such texts are put together from their
        pieces.  Texts with any other white space or with the string of a
        special token are encoded in one go.
        """
        if not text or text[0] in " \n" or text[-1] in " \n" or any(x in text for odd in (ODD_SPACE, WIDE_SPACE, self.special) for x in odd):
            return self.whole(text)
        return b"".join(map(self.__getitem__, f"\0{text}".replace("\n", " \n \0").split(" ")))


def encode(docs: DataFrame, tokenizer_file: str, order_by: list[str | Column], id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Documents in order, each with its ids and the end id: the rows of the files.

    ``part`` numbers the key ranges in order and ``start_in_part`` counts the
    ids before the document in its range.  Null texts have only the end id.
    """
    spark = docs.sparkSession
    memory = spark.sparkContext.broadcast({})  # each Python worker fills its own copy and keeps it between tasks
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), *[k.alias(f"k{i}") for i, k in enumerate(keys)])
    by = [f"k{i}" for i in range(len(keys))]
    rows = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *by).sortWithinPartitions(*by, F.xxhash64("text"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = memory.value.get("pieces") or memory.value.setdefault("pieces", Pieces(tokenizer_file))
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for i in range(0, whole.num_rows, BATCH):
                batch = whole.slice(i, BATCH)
                if len(pieces) > REMEMBERED:
                    pieces.clear()
                ids = [pieces.encode(t.as_py()) + end for t in batch.column(1)]
                sizes = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
                ends = np.cumsum(sizes)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(start + ends - sizes), pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(offsets, values)],
                    ["doc_id", "part", "start_in_part", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    return rows.select("doc_id", "text").mapInArrow(run, SCHEMA)


def write(rows: DataFrame, folder: str) -> None:
    """Write encoded rows as ORC files with row indexes and Bloom filters on ``doc_id``."""
    options = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20)}
    rows.write.options(compression="zstd", **options).orc(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the files with ``start``: the ids of all documents before each one."""
    rows = spark.read.schema(SCHEMA).orc(folder)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per file
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = totals.select("part", before.alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


def checksums(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
            crc = [zlib.crc32(values[i:j].tobytes()) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

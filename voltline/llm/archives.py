"""WARC archives of crawled pages and a globally ordered index of their captures.

Every task writes one archive, its captures sorted by URL key and time, and
beside it a sorted index run.  The runs are merged like an external sort: a
loser tree takes the next capture from up to ``fan_in`` runs at a time, each
merge task handling one range of keys, until one sequence per range is left.  The
result lists the capture history of every URL in order.

Payloads that repeat are stored once: the record with the largest page id keeps
the payload, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.llm.common import staged
from voltline.session import ship_by_value

ship_by_value(__name__)

#: Payloads shorter than this are always stored.
SMALL = 1000
CAPTURE = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
CAPTURE_DDL = "url_key string, captured_at string, page_id long, archive string, offset long, length long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Captures written or read at a time.
BATCH = 8192


def url_key(url: Column) -> Column:
    """Sort key of a URL: host parts from the top domain down, then the rest; empty for null."""
    host = F.lower(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1))
    rest = F.regexp_replace(url, "^(?s:.*?)://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), rest), F.lit(""))


def record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, but no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    name = lambda i: f"<urn:x-page:{'' if i is None else i}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(refers_to)}
    fields["Content-Length"] = str(len(block))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    as_fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    fields = as_fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, as_fields(http), payload


def write(pages: DataFrame, folder: str, captured_at: Column) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives under ``folder``; returns their manifest, already written.

    A null ``html`` is an empty payload.  Copies of the row with the largest
    id of a repeated payload are responses like it; so are repeated payloads
    of which no row has an id.  Only files in the manifest count: what a lost
    or repeated task left behind is not read.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    digests = rows.where(F.length("payload") >= SMALL).select("page_id", F.sha1("payload").alias("digest"))
    owners = digests.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1")
    owners = staged(owners.select("digest", "owner"), "payload-owners")
    rows = rows.withColumn("digest", F.sha1("payload")).join(owners, "digest", "left")
    date = F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("owner")), F.col("owner"))
    rows = rows.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"), url_key(F.col("url")).alias("url_key"), date.alias("captured_at"))
    schema = "archive string, run string, captures long, samples array<struct<url_key string, captured_at string, page_id long>>"
    arrow = pa.schema([("archive", pa.string()), ("run", pa.string()), ("captures", pa.int64()), ("samples", pa.list_(pa.struct(list(CAPTURE)[:3])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        name, at, count, samples = uuid.uuid4().hex, 0, 0, []
        archive, index = f"{root}/{name}.warc.gz", f"{root}/{name}.run"
        with files.open_output_stream(archive, compression=None) as out, files.open_output_stream(index) as to, pq.ParquetWriter(to, CAPTURE) as writer:
            for batch in batches:
                for i in range(0, batch.num_rows, BATCH):
                    part, offsets, sizes = batch.slice(i, BATCH), [], []
                    for page_id, url, body, digest, refers, _, date in zip(*(c for c in part.columns)):
                        packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                        data = packer.compress(record(page_id.as_py(), url.as_py(), date.as_py(), body.as_py(), digest.as_py(), refers.as_py())) + packer.flush()
                        out.write(data)
                        offsets.append(at)
                        sizes.append(len(data))
                        at += len(data)
                    writer.write_table(pa.table([part["url_key"], part["captured_at"], part["page_id"], pa.array([archive] * len(sizes)), pa.array(offsets, pa.int64()), pa.array(sizes, pa.int64())], CAPTURE))
                    samples.append({k: part[k][0].as_py() for k in ("url_key", "captured_at", "page_id")})
                    count += len(sizes)
        if count:
            yield pa.RecordBatch.from_pylist([{"archive": archive, "run": index, "captures": count, "samples": samples}], arrow)

    ordered = rows.sortWithinPartitions("url_key", "captured_at", F.col("page_id").asc_nulls_first())
    return staged(ordered.mapInArrow(run, schema), "archive-manifest")


class LoserTree:
    """Merges sorted iterators of tuples.

    Every inner node remembers the loser of the match played there, so after
    taking the overall winner only the matches on its path are played again.
    """

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs, self.size = runs, max(1, len(runs))
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * self.size
        self.winner = self._build(1) if runs else -1

    def _first(self, i: int, j: int) -> bool:
        a, b = self.heads[i], self.heads[j]
        return b is None or (a is not None and a <= b)

    def _build(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        left, right = self._build(2 * node), self._build(2 * node + 1)
        winner, self.losers[node] = (left, right) if self._first(left, right) else (right, left)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.winner >= 0 and (head := self.heads[self.winner]) is not None:
            yield head
            i = self.winner
            self.heads[i] = next(self.runs[i], None)
            node = (i + self.size) // 2
            while node:
                if self._first(self.losers[node], i):
                    i, self.losers[node] = self.losers[node], i
                node //= 2
            self.winner = i


def _captures(files: fs.FileSystem, path: str, low: tuple | None, high: tuple | None) -> Iterator[tuple]:
    """The captures of a sorted run from ``low`` on and before ``high``, read batch by batch.

    Row groups wholly outside the range are skipped by their statistics.
    """
    with files.open_input_file(path) as source:
        table = pq.ParquetFile(source)
        for group in range(table.num_row_groups):
            keys = table.metadata.row_group(group).column(0).statistics
            if keys and keys.has_min_max and ((low and keys.max < low[0]) or (high and keys.min > high[0])):
                continue
            for batch in table.iter_batches(BATCH, row_groups=[group]):
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    key = _order(row)
                    if high and key >= high:
                        return
                    if not low or key >= low:
                        yield key[:3], row


def _order(row: tuple) -> tuple:
    return row[0], row[1], -(1 << 63) if row[2] is None else row[2]


def _merged(files: fs.FileSystem, low: tuple | None, high: tuple | None, names: list[str]) -> Iterator[pa.Table]:
    merged = (row for _, row in LoserTree([_captures(files, n, low, high) for n in names]))
    while rows := list(islice(merged, BATCH)):
        yield pa.table([pa.array(c, t) for c, t in zip(zip(*rows), CAPTURE.types)], CAPTURE)


def merge(manifest: DataFrame, folder: str, ranges: int, fan_in: int = 64) -> DataFrame:
    """All captures with their key ``range`` and place ``at`` in it: together the order by URL key, time and page id.

    The driver handles file names and one sample per few thousand captures,
    never captures.  More than ``fan_in`` runs are first merged into fewer,
    range by range.
    """
    spark = manifest.sparkSession
    runs = [r["run"] for r in manifest.select("run").orderBy("run").collect()]
    samples = manifest.select(F.explode("samples").alias("s")).select("s.*").distinct().collect()
    keys = sorted(_order(r) for r in samples)
    cuts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []
    bounds = list(zip([None, *cuts], [*cuts, None]))
    names = [runs] * len(bounds)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for i, part in ((i, groups[i]) for b in batches for i in b.column(0).to_pylist()):
            path = f"{root}/{uuid.uuid4().hex}.run"
            with files.open_output_stream(path) as out, pq.ParquetWriter(out, CAPTURE) as writer:
                for table in _merged(files, *bounds[part[0]], part[1]):
                    writer.write_table(table)
            yield pa.RecordBatch.from_pylist([{"range": part[0], "run": path}])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        for i in (i for b in batches for i in b.column(0).to_pylist()):
            at = 0
            for table in _merged(files, *bounds[i], names[i]):
                place = [pa.array([i] * len(table), pa.int64()), pa.array(range(at, at + len(table)), pa.int64())]
                yield from pa.table([*place, *table.columns], ["range", "at", *CAPTURE.names]).to_batches()
                at += len(table)

    while len(names[0]) > fan_in:
        groups = [(i, own[k : k + fan_in]) for i, own in enumerate(names) for k in range(0, len(own), fan_in)]
        done = staged(spark.range(0, len(groups), 1, len(groups)).mapInArrow(shorten, "range long, run string"), "merge-pass")
        names = [[] for _ in bounds]
        for r in done.orderBy("run").collect():
            names[r["range"]].append(r["run"])
    return spark.range(0, len(bounds), 1, len(bounds)).mapInArrow(finish, f"range long, at long, {CAPTURE_DDL}")


def read(captures: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The records of ``captures`` read back from their archives, each archive from front to back.

    Returns ``page_id, url, payload_bytes, payload_digest`` (hex SHA-1),
    ``record_type, refers_to`` and, if asked for, ``payload`` (null for
    revisits).  Length and digest are those of the full payload: taken from the
    payload itself, or for revisits from their header.  A payload that does
    not match its digest stops the read.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", payload binary" if payloads else ""
    page = lambda name: int(name[12:-1]) if name and name[12:-1] else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    name, source = archive, files.open_input_file(archive)
                source.seek(offset)
                fields, http, body = parse_record(zlib.decompress(source.read(length), 31))
                digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                whole = fields["WARC-Type"] == "response"
                if whole and hashlib.sha1(body).hexdigest() != digest:
                    raise ValueError(f"damaged record at {offset} in {archive}")
                rows.append({
                    "page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                    "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")), "payload": body if whole else None,
                })
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, arrow)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, arrow)

    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    arrow = pa.schema(kinds + [("payload", pa.binary())] * payloads)
    places = captures.select("archive", "offset", "length").repartition("archive").sortWithinPartitions("archive", "offset")
    return places.mapInArrow(run, schema)

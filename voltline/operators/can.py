"""CAN-bus log decoding: raw CSV lines to named signal values.

Input is one table of every uploaded log, one row per text line
(``log_id``, ``line_no``, ``line``).  Every grouping key starts with
``log_id``; the per-log side tables (headers, bounds) are small and joined
back, and adaptive execution turns those joins into broadcasts when their
measured size allows.

The signal catalogue is a small, fixed side table.  It is checked for size,
collected once and shipped inside the plan: each frame carries the array
of its signal definitions and is decoded by one higher-order expression,
so the signals of a frame stay together without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.functions.text import strip
from voltline.operators.evaluate import compute_once

#: Largest signal catalogue accepted as side data.
MAX_CATALOGUE_ROWS = 100_000
#: Frame carrying the charger identification, and its serial-number signal.
IDENT_FRAME = 807
SERIAL_SIGNAL = "OverallChargerSerial"
#: Frame carrying the charger's output voltage, current and state.
OUTPUT_FRAME = 256
#: Data lines of each log that count (in file order).
HEAD_LINES = 10_000
REQUIRED_COLUMNS = ("ID", "data", "Recvtime")

_ID_HEX = r"^0[xX][0-9a-fA-F]+$"
#: Hexadecimal ids of up to 64 bits; converting a longer one would stop the job.
_ID_64_BIT = r"^0[xX]0*[0-9a-fA-F]{1,16}$"
_ID_DEC = r"^(0|[1-9][0-9]*)$"
_HEX_PAYLOAD = r"^([0-9a-fA-F]{2}){1,8}$"
_RECV_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,9}))?$"


def distinct_lines(can_lines: DataFrame) -> DataFrame:
    """One row per ``(log_id, line_no)``; loaded-twice rows are identical copies."""
    return can_lines.select("log_id", "line_no", "line").dropDuplicates(["log_id", "line_no"])


def headers(lines: DataFrame) -> DataFrame:
    """Per log: the first non-empty line (``header``, ``header_no``) and its field names.

    ``names`` are the raw fields split at every comma; ``clean_names`` the
    same with every space removed.  Logs without a non-empty line are absent.
    """
    first = (
        lines.where(F.col("line") != "")
        .groupBy("log_id")
        .agg(F.min(F.struct("line_no", "line")).alias("h"))
        .select("log_id", F.col("h.line_no").alias("header_no"), F.col("h.line").alias("header"))
    )
    names = F.split(F.col("header"), ",", -1)
    return first.withColumns({"names": names, "clean_names": F.transform(names, lambda n: F.replace(n, F.lit(" "), F.lit("")))})


def require_columns(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """Per distinct log: whether its header names ID, data and Recvtime, and ``accepted``."""
    logs = lines.select("log_id").distinct()
    h = headers(lines) if header_table is None else header_table
    out = logs.join(h, "log_id", "left")
    flags = {
        "has_id": F.coalesce(F.array_contains("clean_names", "ID"), F.lit(False)),
        "has_data": F.coalesce(F.array_contains("clean_names", "data"), F.lit(False)),
        "has_recvtime": F.coalesce(F.array_contains("clean_names", "Recvtime"), F.lit(False)),
    }
    out = out.withColumns(flags)
    return out.select(
        "log_id", "has_id", "has_data", "has_recvtime", (F.col("has_id") & F.col("has_data") & F.col("has_recvtime")).alias("accepted")
    )


def header_profile(lines: DataFrame) -> DataFrame:
    """One row per header field of every log: position, raw name, name without spaces."""
    h = headers(lines)
    return h.select(
        "log_id", F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("clean_names").alias("c"))).alias("position", "f")
    ).select("log_id", F.col("position").cast("int"), F.col("f.n").alias("name"), F.col("f.c").alias("clean_name"))


def read_csv_rows(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """Data lines of accepted logs with their raw ``recvtime``, ``id`` and ``data`` fields.

    Lines after the header, empty lines skipped, split at every comma and
    matched to header names by position; a short line gives null fields.
    The raw ``line`` is kept for reject reports.
    """
    h = headers(lines) if header_table is None else header_table
    pos = {c: F.array_position(F.col("clean_names"), c) for c in REQUIRED_COLUMNS}
    h = h.where((pos["ID"] > 0) & (pos["data"] > 0) & (pos["Recvtime"] > 0)).select(
        "log_id", "header_no", pos["ID"].alias("_pid"), pos["data"].alias("_pdata"), pos["Recvtime"].alias("_ptime")
    )
    body = lines.where(F.col("line") != "").join(h, "log_id")
    body = body.where(F.col("line_no") > F.col("header_no"))
    fields = F.split(F.col("line"), ",", -1)
    return body.select(
        "log_id",
        F.col("line_no").alias("seq"),
        "line",
        F.try_element_at(fields, F.col("_ptime").cast("int")).alias("recvtime"),
        F.try_element_at(fields, F.col("_pid").cast("int")).alias("id"),
        F.try_element_at(fields, F.col("_pdata").cast("int")).alias("data"),
    )


def head_per_log(rows: DataFrame, n: int = HEAD_LINES) -> DataFrame:
    """Rows ranked by ``seq`` within each log, keeping ranks up to ``n``; adds ``rank``.

    Copies of a row share its rank and are removed after the limit, within
    the same partitions.  The rank filter becomes a window group limit: each
    task keeps at most ``n`` lines per log before the shuffle, so a very long
    log sends ``n`` lines per task rather than all of them.  The session
    limit for that rewrite is raised to ``n`` by the jobs.
    """
    w = F.dense_rank().over(_by_log_seq())
    return rows.withColumn("rank", w).where(F.col("rank") <= n).dropDuplicates(["log_id", "seq"])


def _by_log_seq():
    from pyspark.sql import Window

    return Window.partitionBy("log_id").orderBy("seq")


def parse_log_time(text: Column) -> Column:
    """Receive time text to a UTC timestamp; null when it is not a real calendar time.

    Accepts ``YYYY-MM-DD`` then a space or ``T`` then ``HH:MM:SS`` with an
    optional fraction of 1 to 9 digits, cut to microseconds.
    """
    t = strip(text)
    date = F.regexp_extract(t, _RECV_TIME, 1)
    clock = F.regexp_extract(t, _RECV_TIME, 2)
    frac = F.rpad(F.substring(F.regexp_extract(t, _RECV_TIME, 4), 1, 6), 6, "0")
    stamp = F.concat(date, F.lit(" "), clock, F.lit("."), frac)
    return F.when(t.rlike(_RECV_TIME), F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")))


def parse_frames(rows: DataFrame) -> DataFrame:
    """Turn counted data rows into frames; malformed rows get a ``reason``.

    Adds ``frame_id``, ``n_bytes``, ``word`` (payload hex read as one unsigned
    big-endian number, kept as the bigint with the same bits), ``ts`` and
    ``reason`` (null for frames).
    """
    id_t = strip(F.col("id"))
    data_t = strip(F.col("data"))
    hexdigits = F.substring(data_t, 3, 1 << 20)
    frame_id = (
        F.when(id_t.rlike(_ID_64_BIT), F.conv(F.substring(id_t, 3, 1 << 20), 16, 10).try_cast("bigint"))
        .when(id_t.rlike(_ID_DEC), id_t.try_cast("bigint"))
    )
    staged = rows.withColumns({"_fid": frame_id, "_hex": hexdigits})
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing id field"))
        .when(~(id_t.rlike(_ID_HEX) | id_t.rlike(_ID_DEC)), F.lit("malformed id"))
        .when(F.col("_fid").isNull(), F.lit("id out of range"))
        .when(F.col("data").isNull(), F.lit("missing data field"))
        .when(~F.col("_hex").rlike(_HEX_PAYLOAD), F.lit("malformed payload"))
    )
    good = reason.isNull()
    return compute_once(
        staged,
        {
            "frame_id": F.when(good, F.col("_fid")),
            "n_bytes": F.when(good, (F.length("_hex") / 2).cast("int")),
            "word": F.when(good, F.conv(F.col("_hex"), 16, -10).cast("bigint")),
            "ts": F.when(good, parse_log_time(F.col("recvtime"))),
            "reason": reason,
        },
        drop=("_fid", "_hex"),
    )


# ---------------------------------------------------------------------------
# Catalogue decoding


def catalogue_rows(signal_defs: DataFrame, limit: int = MAX_CATALOGUE_ROWS) -> list[dict]:
    """The signal catalogue as plain rows, refusing tables above ``limit`` rows."""
    cols = ["frame_id", "signal", "start", "length", "little_endian", "signed", "is_float", "scale", "offset", "choices", "categorical", "kept"]
    fetched = signal_defs.select(*cols).limit(limit + 1).collect()
    if len(fetched) > limit:
        raise ValueError(f"signal catalogue has more than the side-data limit of {limit} rows")
    rows = list({(r["frame_id"], r["signal"]): r.asDict() for r in fetched}.values())
    big_endian = [r for r in rows if not r["little_endian"]]
    if big_endian:
        raise ValueError("big-endian signals are not supported: " + ", ".join(r["signal"] for r in big_endian))
    return sorted(rows, key=lambda r: (r["frame_id"], r["start"], r["signal"]))


_SIGNAL_TYPE = T.StructType(
    [
        T.StructField("signal", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("signed", T.BooleanType()),
        T.StructField("is_float", T.BooleanType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("offset", T.DoubleType()),
        T.StructField("choices", T.MapType(T.LongType(), T.StringType())),
        T.StructField("categorical", T.BooleanType()),
    ]
)


def frame_catalogue(spark, rows: list[dict], frame_ids: set[int] | None = None) -> DataFrame:
    """One row per frame id: its signals (ordered by start bit) and bytes needed."""
    by_frame: dict[int, list[dict]] = {}
    for r in rows:
        if frame_ids is None or r["frame_id"] in frame_ids:
            by_frame.setdefault(r["frame_id"], []).append(r)
    data = []
    for fid, sigs in sorted(by_frame.items()):
        needed = max((s["start"] + s["length"] + 7) // 8 for s in sigs)
        data.append(
            (
                int(fid),
                [
                    (s["signal"], s["start"], s["length"], s["signed"], s["is_float"], float(s["scale"]), float(s["offset"]),
                     dict(s["choices"]) if s["choices"] is not None else None, bool(s["categorical"]))
                    for s in sigs
                ],
                int(needed),
            )
        )
    schema = T.StructType(
        [
            T.StructField("frame_id", T.LongType()),
            T.StructField("signals", T.ArrayType(_SIGNAL_TYPE)),
            T.StructField("needed_bytes", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(data, schema)


def float32_sql(bits: str) -> str:
    """SQL for the IEEE single of the low 32 bits of ``bits``, widened to double."""
    e = f"(shiftrightunsigned({bits}, 23) & 255)"
    m = f"({bits} & 8388607)"
    sign = f"(CASE WHEN (shiftrightunsigned({bits}, 31) & 1) = 1 THEN -1.0D ELSE 1.0D END)"
    mag = (
        f"(CASE WHEN {e} = 0 THEN CAST({m} AS DOUBLE) * power(2.0D, -149.0D) "
        f"WHEN {e} = 255 THEN (CASE WHEN {m} = 0 THEN double('Infinity') ELSE double('NaN') END) "
        f"ELSE CAST({m} + 8388608 AS DOUBLE) * power(2.0D, CAST({e} - 150 AS DOUBLE)) END)"
    )
    return f"({sign} * {mag})"


def _finite_sql(v: str) -> str:
    return f"(CASE WHEN isnan({v}) OR abs({v}) = double('Infinity') THEN NULL ELSE {v} END)"


# Bits start..start+length-1 of the payload word, bit 0 least significant.
_RAW_SQL = (
    "CASE WHEN s.length >= 64 THEN shiftrightunsigned(word, s.start) "
    "ELSE shiftrightunsigned(word, s.start) & (shiftleft(1L, s.length) - 1L) END"
)
_SIGNED_SQL = "CASE WHEN s.signed AND s.length < 64 THEN shiftright(shiftleft(r.raw, 64 - s.length), 64 - s.length) ELSE r.raw END"

_DECODE_SQL = f"""
transform(
  transform(signals, s -> named_struct('s', s, 'raw', {_RAW_SQL})),
  r -> named_struct(
    'signal', r.s.signal,
    'categorical', r.s.categorical,
    'is_float', r.s.is_float,
    'start', r.s.start,
    'value', {_finite_sql(
        "CASE WHEN r.s.is_float THEN " + float32_sql("r.raw") + " ELSE "
        "(CASE WHEN NOT r.s.signed AND r.raw < 0 THEN CAST(r.raw AS DOUBLE) + 18446744073709551616.0D "
        "ELSE CAST(" + _SIGNED_SQL.replace("s.", "r.s.") + " AS DOUBLE) END) * r.s.scale + r.s.offset END"
    )},
    'label', CASE WHEN r.s.choices IS NULL THEN NULL
             ELSE coalesce(try_element_at(r.s.choices, {_SIGNED_SQL.replace("s.", "r.s.")}),
                           CAST({_SIGNED_SQL.replace("s.", "r.s.")} AS STRING)) END
  )
)
"""


def decode_frames(frames: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Decode frames whose id the catalogue lists; others are dropped.

    Adds ``decoded``, an array of ``(signal, categorical, is_float, start,
    value, label)`` in start-bit order, and ``reason``: null for decoded
    frames, otherwise why the frame was refused (no receive time, or a
    payload shorter than one of its signals needs).
    """
    joined = frames.join(F.broadcast(catalogue), "frame_id")
    reason = (
        F.when(F.col("ts").isNull(), F.lit("receive time missing or invalid"))
        .when(F.col("n_bytes") < F.col("needed_bytes"), F.lit("payload too short for the frame's signals"))
    )
    decoded = F.when(reason.isNull(), F.expr(_DECODE_SQL))
    return compute_once(joined, {"frame_reason": reason, "decoded": decoded}, drop=("signals", "needed_bytes"))


def signal_rows(decoded_frames: DataFrame) -> DataFrame:
    """Long form of decoded frames: one row per (frame, signal)."""
    return decoded_frames.select(
        "log_id", "seq", "ts", "frame_id", F.explode("decoded").alias("d")
    ).select("log_id", "seq", "ts", "frame_id", F.col("d.signal").alias("signal"), F.col("d.value").alias("value"),
             F.col("d.label").alias("label"), F.col("d.categorical").alias("categorical"))


def float_signals(decoded_frames: DataFrame) -> DataFrame:
    """The two little-endian singles of float frames, assigned to their float signals.

    ``x`` is bits 0-31 and ``y`` bits 32-63.  A frame with two signals gives
    the first (lower start) ``x`` and the second ``y``; otherwise a float
    signal starting at bit 0 takes ``x`` and one starting at bit 32 takes ``y``.
    """
    has_float = F.exists("decoded", lambda d: d.getField("is_float"))
    fr = decoded_frames.where(has_float).withColumns(
        {
            "x": F.expr(_finite_sql(float32_sql("word"))),
            "y": F.expr(_finite_sql(float32_sql("shiftrightunsigned(word, 32)"))),
            "_n": F.size("decoded"),
        }
    )
    rows = fr.select("log_id", "seq", "frame_id", "x", "y", "_n", F.posexplode("decoded").alias("i", "d")).where("d.is_float")
    value = (
        F.when(F.col("_n") == 2, F.when(F.col("i") == 0, F.col("x")).otherwise(F.col("y")))
        .when(F.col("d.start") == 0, F.col("x"))
        .when(F.col("d.start") == 32, F.col("y"))
    )
    return rows.select("log_id", "seq", "frame_id", F.col("d.signal").alias("signal"), "x", "y", value.alias("value"))


def first_serial(frames: DataFrame, accepted_logs: DataFrame, serial_def: dict) -> DataFrame:
    """Per accepted log: the serial number from its lowest-seq identification frame."""
    start, length = int(serial_def["start"]), int(serial_def["length"])
    raw = F.expr(
        f"CASE WHEN {length} >= 64 THEN shiftrightunsigned(word, {start}) "
        f"ELSE shiftrightunsigned(word, {start}) & (shiftleft(1L, {length}) - 1L) END"
    )
    serial = (raw * F.lit(float(serial_def["scale"])) + F.lit(float(serial_def["offset"])))
    ident = (
        frames.where((F.col("reason").isNull()) & (F.col("frame_id") == IDENT_FRAME))
        .groupBy("log_id")
        .agg(F.min(F.struct("seq", "word")).alias("f"))
        .select("log_id", F.col("f.word").alias("word"))
        .select("log_id", serial.cast("bigint").alias("serial"))
    )
    return accepted_logs.select("log_id").join(ident, "log_id", "left")

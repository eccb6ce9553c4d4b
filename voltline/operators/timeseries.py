"""Regularising decoded CAN signals in time.

Steps, per log: drop frames that repeat an earlier frame's values, merge
signals to one value per millisecond, then evaluate each signal on a grid
(every millisecond, or every whole second) by linear interpolation in time.

Interpolation only evaluates the output grid: each observation emits the
grid points between itself and the next observation of the same signal,
found with ``lead`` over ``(log_id, signal)`` ordered by time, so no dense
intermediate grid is built for the per-second series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions.names import clean_name


def _each_between(df: DataFrame, lo: Column, hi: Column, out: str) -> DataFrame:
    """One row per whole number ``out`` from ``lo`` to ``hi``.

    Ranges are split into large, then small blocks before single numbers, so a
    gap of years in a log never becomes one long array in one row.
    """
    df = df.withColumns({"_lo": lo, "_hi": hi}).where("_lo <= _hi")
    for bits in (28, 14):
        df = df.withColumn("_block", F.explode(F.sequence(F.shiftright("_lo", bits), F.shiftright("_hi", bits))))
        start = F.shiftleft("_block", bits)
        df = df.withColumns({"_lo": F.greatest("_lo", start), "_hi": F.least("_hi", start + ((1 << bits) - 1))})
    return df.withColumn(out, F.explode(F.sequence("_lo", "_hi"))).drop("_lo", "_hi", "_block")


def dedup_frames(decoded_frames: DataFrame, same_time: bool = False) -> DataFrame:
    """Keep a frame only when no lower-seq frame of its log has the same id and values.

    Values and labels of every signal are compared (nulls equal); the
    receive time is ignored unless ``same_time`` asks for equal times too.  Aggregation keeps the lowest ``seq`` per
    ``(log_id, frame_id, values)`` and partial aggregation combines repeats
    inside each task before the shuffle.
    """
    sig = F.transform("decoded", lambda d: F.struct(d.getField("signal"), d.getField("value"), d.getField("label")))
    return (
        decoded_frames.groupBy("log_id", "frame_id", sig.alias("_sig"), *(["ts"] if same_time else []))
        .agg(F.min(F.struct("seq", "ts", "decoded")).alias("k"))
        .select("log_id", F.col("k.seq").alias("seq"), F.col("k.ts").alias("ts"), "frame_id", F.col("k.decoded").alias("decoded"))
    )


def merge_by_millisecond(signals: DataFrame) -> DataFrame:
    """One row per ``(log_id, ts, signal)``, ts cut to the millisecond.

    Rows with a null value are removed first; the row with the lowest seq
    gives value and label.
    """
    ms = F.timestamp_millis(F.floor(F.unix_micros("ts") / 1000).cast("long"))
    keep = signals.where(F.col("value").isNotNull()).withColumn("ts", ms)
    return (
        keep.groupBy("log_id", "ts", "signal")
        .agg(F.min(F.struct("seq", "value", "label", "categorical")).alias("m"))
        .select("log_id", "ts", "signal", F.col("m.value").alias("value"), F.col("m.label").alias("label"),
                F.col("m.categorical").alias("categorical"))
    )


def log_bounds(merged: DataFrame) -> DataFrame:
    """Per log: least and greatest merged time, in milliseconds (``lo_ms``, ``hi_ms``)."""
    ms = F.unix_millis("ts")
    return merged.groupBy("log_id").agg(F.min(ms).alias("lo_ms"), F.max(ms).alias("hi_ms"))


def categorical_flags(merged: DataFrame) -> DataFrame:
    """Per log, one ``signal_label`` feature for every label a categorical signal shows."""
    return (
        merged.where(F.col("categorical") & F.col("label").isNotNull())
        .select("log_id", F.concat(F.col("signal"), F.lit("_"), F.col("label")).alias("raw_feature"))
        .distinct()
    )


def _segments(merged: DataFrame) -> DataFrame:
    """Numeric observations with the next observation of the same signal (``next_ms``, ``next_v``)."""
    w = Window.partitionBy("log_id", "signal").orderBy("t_ms")
    obs = merged.where(~F.col("categorical")).select("log_id", "signal", F.unix_millis("ts").alias("t_ms"), "value")
    return obs.withColumns(
        {
            "next_ms": F.lead("t_ms").over(w),
            "next_v": F.lead("value").over(w),
            "is_first": F.row_number().over(w) == 1,
        }
    )


def _interpolate(t_ms: Column) -> Column:
    slope = (F.col("next_v") - F.col("value")) / (F.col("next_ms") - F.col("t_ms")).cast("double")
    offset = F.greatest(t_ms - F.col("t_ms"), F.lit(0)).cast("double")
    return F.when(F.col("next_ms").isNull(), F.col("value")).otherwise(slope * offset + F.col("value"))


def resample_seconds(merged: DataFrame) -> DataFrame:
    """Per log, the value of every signal at each whole second ``s`` with floor(L) < s <= H.

    L and H are the log's least and greatest merged time.  Numeric signals
    are interpolated linearly in time (the first value before the first
    observation, the last after the last); every categorical flag of the log
    is 1.0 at each second.  Output: ``log_id``, ``second``, ``feature`` (clean
    name), ``value``.
    """
    bounds = log_bounds(merged).select(
        "log_id",
        (F.floor(F.col("lo_ms") / 1000) + 1).cast("long").alias("g_lo"),
        F.floor(F.col("hi_ms") / 1000).cast("long").alias("g_hi"),
    )
    seg = _segments(merged).join(bounds, "log_id")
    # seconds s with t_ms <= s*1000 < next_ms; the first observation also covers the seconds before it
    first_s = F.ceil(F.col("t_ms") / 1000).cast("long")
    end_s = F.when(F.col("next_ms").isNull(), F.col("g_hi")).otherwise(F.ceil(F.col("next_ms") / 1000).cast("long") - 1)
    lo = F.greatest(F.when(F.col("is_first"), F.col("g_lo")).otherwise(first_s), F.col("g_lo"))
    hi = F.least(end_s, F.col("g_hi"))
    numeric = _each_between(seg, lo, hi, "s").select(
        "log_id",
        F.timestamp_seconds("s").alias("second"),
        clean_name(F.col("signal")).alias("feature"),
        _interpolate(F.col("s") * 1000).alias("value"),
    )
    flags = categorical_flags(merged).join(bounds, "log_id")
    flags = _each_between(flags, F.col("g_lo"), F.col("g_hi"), "s").select(
        "log_id",
        F.timestamp_seconds("s").alias("second"),
        clean_name(F.col("raw_feature")).alias("feature"),
        F.lit(1.0).alias("value"),
    )
    return numeric.unionByName(flags)


def interpolate_milliseconds(merged: DataFrame) -> DataFrame:
    """Per log, every numeric signal at every millisecond from L to H, linear in time.

    Output: ``log_id``, ``ts``, ``feature`` (clean name), ``value``.
    """
    bounds = log_bounds(merged)
    seg = _segments(merged).join(bounds, "log_id")
    lo = F.when(F.col("is_first"), F.col("lo_ms")).otherwise(F.col("t_ms"))
    hi = F.when(F.col("next_ms").isNull(), F.col("hi_ms")).otherwise(F.col("next_ms") - 1)
    return _each_between(seg, lo, hi, "g").select(
        "log_id",
        F.timestamp_millis("g").alias("ts"),
        clean_name(F.col("signal")).alias("feature"),
        _interpolate(F.col("g")).alias("value"),
    )

"""Charger diagnostics over CAN-bus log uploads.

One lazy plan covers every log: read and check each log's header, keep
its first 10,000 data lines, parse and decode frames with the signal
catalogue, drop repeated readings, merge to milliseconds, resample to
whole seconds, build scaled model inputs, score each second with the
logistic fault model, average per log, label the log and archive its raw
lines in a folder per verdict.  Malformed lines and frames go to a reject
table with the stage that refused them; they never fail a log.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions.names import clean_name
from voltline.operators import can, features, history, log_types, timeseries
from voltline.plans.common import materialize, write_once
from voltline.session import delete_own_dir, run_dir, ship_by_value, use_utc
from voltline.sources.tables import read_table

FEATURE_PLAN_SQL = """
SELECT m.position, m.feature, m.weight, s.feature IS NOT NULL AS in_scaler, s.center, s.scale, m.intercept
FROM fault_model m LEFT JOIN scaler_params s ON s.feature = m.feature
"""

REQUIRE_COLUMNS_SQL = """
WITH logs AS (SELECT DISTINCT log_id FROM can_lines),
h AS (
  SELECT log_id, string_split(replace(min_by(line, line_no), ' ', ''), ',') AS names
  FROM (SELECT DISTINCT log_id, line_no, line FROM can_lines) WHERE line <> '' GROUP BY log_id
)
SELECT logs.log_id,
       coalesce(list_contains(names, 'ID'), false) AS has_id,
       coalesce(list_contains(names, 'data'), false) AS has_data,
       coalesce(list_contains(names, 'Recvtime'), false) AS has_recvtime,
       coalesce(list_contains(names, 'ID') AND list_contains(names, 'data') AND list_contains(names, 'Recvtime'), false)
         AS accepted
FROM logs LEFT JOIN h USING (log_id)
"""

CSV_HEADER_PROFILE_SQL = """
WITH h AS (
  SELECT log_id, string_split(min_by(line, line_no), ',') AS names
  FROM (SELECT DISTINCT log_id, line_no, line FROM can_lines) WHERE line <> '' GROUP BY log_id
)
SELECT log_id, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS position, unnest(names) AS name,
       replace(unnest(names), ' ', '') AS clean_name
FROM h
"""

_SESSION_CONF = {"spark.sql.optimizer.windowGroupLimitThreshold": str(can.HEAD_LINES)}


def _format_reply(pct: pd.Series) -> pd.Series:
    # Python's %-formatting rounds the exact binary value half to even
    return pct.map(lambda p: None if pd.isna(p) else "\n\nProbability of faulty ISO Board: %.2f %%\n\n" % p)


def _refusal() -> F.Column:
    """Why a log is refused: the required header fields it lacks."""
    missing = F.concat_ws(
        ", ",
        F.when(~F.col("has_id"), F.lit("ID")),
        F.when(~F.col("has_data"), F.lit("data")),
        F.when(~F.col("has_recvtime"), F.lit("Recvtime")),
    )
    return F.concat(F.lit("log refused: header lacks "), missing)


class CanDiagnosis:
    """All intermediate tables of one diagnosis run, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, run_time: datetime | None = None, head_lines: int | None = can.HEAD_LINES):
        use_utc(spark)
        for k, v in _SESSION_CONF.items():
            if int(spark.conf.get(k, "0") or 0) < int(v):
                spark.conf.set(k, v)
        self.spark = spark
        self.data_dir = data_dir
        self.head_lines = head_lines
        self._staged: list[str] = []
        t = run_time or datetime.now(timezone.utc)
        self.run_time = t.astimezone(timezone.utc) if t.tzinfo else t.replace(tzinfo=timezone.utc)

    # -- inputs ---------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """The uploaded lines; a line loaded twice is there twice."""
        return read_table(self.spark, self.data_dir, "can_lines").select("log_id", "line_no", "line")

    @cached_property
    def catalogue_rows(self) -> list[dict]:
        return can.catalogue_rows(read_table(self.spark, self.data_dir, "signal_defs"))

    @cached_property
    def plan_rows(self) -> list[dict]:
        return features.collect_plan(self.feature_plan)

    @cached_property
    def feature_plan(self) -> DataFrame:
        return features.feature_plan(
            read_table(self.spark, self.data_dir, "fault_model"), read_table(self.spark, self.data_dir, "scaler_params")
        )

    def stage(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write an intermediate table once; the branches that reuse it read it back."""
        path = run_dir(self.spark, purpose)
        self._staged.append(path)
        return write_once(self.spark, df, path)

    def discard_staged(self) -> None:
        """Delete the intermediate tables of this run; results that still read them must be written first."""
        while self._staged:
            delete_own_dir(self.spark, self._staged.pop())

    # -- headers and rows ------------------------------------------------
    @cached_property
    def headers(self) -> DataFrame:
        return self.stage(can.headers(self.lines), "can-headers")

    @cached_property
    def required(self) -> DataFrame:
        return can.require_columns(self.lines, self.headers)

    @cached_property
    def csv_rows(self) -> DataFrame:
        return can.read_csv_rows(can.distinct_lines(self.lines), self.headers)

    @cached_property
    def head(self) -> DataFrame:
        if self.head_lines is None:
            return self.csv_rows
        return can.head_per_log(can.read_csv_rows(self.lines, self.headers), self.head_lines)

    @cached_property
    def parsed(self) -> DataFrame:
        return self.stage(can.parse_frames(self.head), "can-frames")

    @cached_property
    def frames(self) -> DataFrame:
        return self.parsed.where(F.col("reason").isNull())

    # -- decoding --------------------------------------------------------
    @cached_property
    def decode_catalogue(self) -> DataFrame:
        kept = {r["frame_id"] for r in self.catalogue_rows if r["kept"] and r["frame_id"] != can.IDENT_FRAME}
        return can.frame_catalogue(self.spark, self.catalogue_rows, kept)

    @cached_property
    def decoded_all(self) -> DataFrame:
        return can.decode_frames(self.frames, self.decode_catalogue)

    @cached_property
    def decoded(self) -> DataFrame:
        return self.decoded_all.where(F.col("frame_reason").isNull())

    @cached_property
    def signals(self) -> DataFrame:
        return can.signal_rows(self.decoded)

    @cached_property
    def serials(self) -> DataFrame:
        defs = [r for r in self.catalogue_rows if r["frame_id"] == can.IDENT_FRAME and r["signal"] == can.SERIAL_SIGNAL]
        if not defs:
            raise ValueError("the signal catalogue has no serial-number signal")
        accepted = self.required.where("accepted")
        return can.first_serial(self.frames, accepted, defs[0])

    # -- regularising ----------------------------------------------------
    @cached_property
    def kept_frames(self) -> DataFrame:
        return timeseries.dedup_frames(self.decoded)

    @cached_property
    def merged(self) -> DataFrame:
        return self.stage(timeseries.merge_by_millisecond(can.signal_rows(self.kept_frames)), "can-merged")

    @cached_property
    def flags(self) -> DataFrame:
        return timeseries.categorical_flags(self.merged)

    @cached_property
    def resampled(self) -> DataFrame:
        return timeseries.resample_seconds(self.merged)

    # -- scoring ---------------------------------------------------------
    @cached_property
    def scaled(self) -> DataFrame:
        return features.scaled_feature_rows(self.resampled, self.plan_rows)

    @cached_property
    def scores(self) -> DataFrame:
        return features.logistic_scores(self.scaled, self.plan_rows)

    @cached_property
    def means(self) -> DataFrame:
        return features.mean_probability(self.scores)

    @cached_property
    def labels(self) -> DataFrame:
        return features.label_by_threshold(self.means)

    def archive_name(self, serial) -> F.Column:
        stamp = self.run_time.strftime("%Y_%m_%d_%H_%M")
        return F.concat(F.coalesce(serial.cast("string"), F.lit("None")), F.lit(f"_{stamp}.csv"))

    @cached_property
    def diagnosis(self) -> DataFrame:
        req = self.required.select("log_id", "accepted", "has_id", "has_data", "has_recvtime")
        out = req.join(self.serials, "log_id", "left").join(self.labels, "log_id", "left")
        reason = (
            F.when(F.col("probability_pct").isNotNull(), F.lit(None).cast("string"))
            .when(~F.col("accepted"), _refusal())
            .otherwise(F.lit("no scored seconds: the log has no decodable signals spanning a whole second"))
        )
        return out.select(
            "log_id",
            F.when(F.col("accepted"), F.col("serial")).alias("serial"),
            "probability_pct",
            "verdict",
            reason.alias("reason"),
        )

    def archive(self, diagnosis: DataFrame, path: str) -> DataFrame:
        """Write the raw lines of every log with a verdict under ``path/verdict=...``.

        Copies of a line meet in one range of lines, so they are removed where they are written.
        """
        scored = diagnosis.where(F.col("verdict").isNotNull()).select(
            "log_id", "verdict", self.archive_name(F.col("serial")).alias("archive_name")
        )
        rows = self.lines.join(scored, "log_id").select("verdict", "archive_name", "log_id", "line_no", "line")
        (
            rows.repartitionByRange("log_id", "line_no")
            .dropDuplicates(["log_id", "line_no"])
            .sortWithinPartitions("verdict", "log_id", "line_no")
            .write.mode("overwrite")
            .partitionBy("verdict")
            .parquet(path)
        )
        return self.spark.read.parquet(path).select("verdict", "archive_name", "log_id", "line_no", "line")


# ---------------------------------------------------------------------------
# Queries


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: whether its header names ID, data and Recvtime, and whether it is accepted."""
    return CanDiagnosis(spark, data_dir).required


def csv_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields of every log: position, raw name and name without spaces."""
    return can.header_profile(CanDiagnosis(spark, data_dir).lines)


def read_can_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of accepted logs with their raw Recvtime, ID and data fields."""
    return CanDiagnosis(spark, data_dir).csv_rows.select("log_id", "seq", "recvtime", "id", "data")


def head_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10,000 data lines of each accepted log, with their rank."""
    return CanDiagnosis(spark, data_dir).head.select("log_id", "seq", F.col("rank").cast("int"))


def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receive time of every data line of accepted logs as a UTC timestamp."""
    rows = CanDiagnosis(spark, data_dir).csv_rows
    return rows.select("log_id", "seq", can.parse_log_time(F.col("recvtime")).alias("ts"))


def parse_can_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted lines parsed into frame id, payload word and receive time."""
    return CanDiagnosis(spark, data_dir).frames.select("log_id", "seq", "frame_id", "n_bytes", "word", "ts")


def can_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted lines that are not frames, and frames the catalogue decode refuses."""
    return _line_rejects(CanDiagnosis(spark, data_dir))


def _line_rejects(job: CanDiagnosis) -> DataFrame:
    lines = job.parsed.where(F.col("reason").isNotNull()).select(
        "log_id", "seq", F.lit("line").alias("stage"), "line", "reason"
    )
    frames = job.decoded_all.where(F.col("frame_reason").isNotNull()).select(
        "log_id", "seq", F.lit("frame").alias("stage"), "line", F.col("frame_reason").alias("reason")
    )
    return lines.unionByName(frames)


def can_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage (log, line, frame) and reason: refused rows and the logs they come from.

    Refused logs count once each; rejected lines and frames count per row.
    The counts combine map-side before the shuffle, so a log with many bad
    lines adds one partial count per task rather than its rows.
    """
    job = CanDiagnosis(spark, data_dir)
    logs = job.required.where(~F.col("accepted")).select("log_id", F.lit("log").alias("stage"), _refusal().alias("reason"))
    rows = _line_rejects(job).select("log_id", "stage", "reason")
    return logs.unionByName(rows).groupBy("stage", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("log_id").alias("n_logs")
    )


def decode_can_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept frames decoded into named signal values and choice labels."""
    return CanDiagnosis(spark, data_dir).signals.select("log_id", "seq", "ts", "frame_id", "signal", "value", "label")


def decode_can_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two IEEE singles of float frames, assigned to their float signals."""
    return can.float_signals(CanDiagnosis(spark, data_dir).decoded)


def first_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted log: the charger serial number of its first identification frame."""
    return CanDiagnosis(spark, data_dir).serials


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded frames that do not repeat an earlier frame's values."""
    return CanDiagnosis(spark, data_dir).kept_frames.select("log_id", "seq", "ts", "frame_id")


def merge_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per signal and millisecond of each log, the first non-null in file order."""
    return CanDiagnosis(spark, data_dir).merged.select("log_id", "ts", "signal", "value", "label")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence flags ``signal_label`` for every label a categorical signal shows in a log."""
    flags = CanDiagnosis(spark, data_dir).flags
    return flags.select("log_id", F.col("raw_feature").alias("feature"), F.lit(1.0).alias("value"))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feature names and their clean names; stops on two names of one log that collide."""
    job = CanDiagnosis(spark, data_dir)
    numeric = job.merged.where(~F.col("categorical")).select("log_id", F.col("signal").alias("raw_name"))
    names = numeric.unionByName(job.flags.select("log_id", F.col("raw_feature").alias("raw_name"))).distinct()
    names = names.withColumn("clean_name", clean_name(F.col("raw_name")))
    clash = names.groupBy("log_id", "clean_name").agg(F.count_distinct("raw_name").alias("n")).where("n > 1").limit(1).collect()
    if clash:
        raise ValueError(f"feature names collide after cleaning in log {clash[0]['log_id']}: {clash[0]['clean_name']}")
    return names.select("raw_name", "clean_name").distinct()


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric signal of each log at every millisecond, interpolated linearly."""
    return timeseries.interpolate_milliseconds(CanDiagnosis(spark, data_dir).merged)


def resample_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of each log at each whole second after the first."""
    return CanDiagnosis(spark, data_dir).resampled


def _signal(name: str) -> Column:
    return F.try_element_at(F.filter("decoded", lambda d: d.getField("signal") == name), F.lit(1))


def pivot_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded frames as a wide table, one column per kept signal (label for categorical ones)."""
    job = CanDiagnosis(spark, data_dir)
    kept = [r for r in job.catalogue_rows if r["kept"] and r["frame_id"] != can.IDENT_FRAME]
    cols = []
    for r in kept:
        cols.append(_signal(r["signal"]).getField("label" if r["categorical"] else "value").alias(r["signal"]))
    return job.decoded.select("log_id", "seq", "ts", *cols)


def feature_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: weight, whether and how the scaler scales it, and the intercept."""
    return CanDiagnosis(spark, data_dir).feature_plan


def scaled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input array of each resampled second."""
    return CanDiagnosis(spark, data_dir).scaled


def score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault-class probability of each resampled second."""
    return CanDiagnosis(spark, data_dir).scores


def mean_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: scored seconds and mean fault probability as a percentage."""
    return CanDiagnosis(spark, data_dir).means


def label_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored log: 'ISO Fault' above 80 percent, else 'Random'."""
    return CanDiagnosis(spark, data_dir).labels


def format_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored log: the reply line with the percentage to two decimals."""
    means = CanDiagnosis(spark, data_dir).means
    reply = F.pandas_udf(_format_reply, "string")
    return means.select("log_id", "probability_pct", reply(F.col("probability_pct")).alias("reply"))


def archive_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted log: archive file name from its serial and the run time."""
    job = CanDiagnosis(spark, data_dir)
    return job.serials.select("log_id", job.archive_name(F.col("serial")).alias("archive_name"))


def archive_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of every diagnosed log written in a folder per verdict, read back."""
    job = CanDiagnosis(spark, data_dir)
    diagnosis = materialize(spark, job.diagnosis, "can-diagnosis")
    job.discard_staged()
    return job.archive(diagnosis, run_dir(spark, "can-archive"))


def can_diagnosis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose every log, archive the raw lines of scored logs by verdict, return the verdicts."""
    job = CanDiagnosis(spark, data_dir)
    diagnosis = materialize(spark, job.diagnosis, "can-diagnosis")
    job.discard_staged()
    job.archive(diagnosis, run_dir(spark, "can-archive"))
    return diagnosis


def can_history_job(spark: SparkSession, data_dir: str, step_seconds: float = 1) -> DataFrame:
    """All signals of every whole log at a fixed time step, with a flag per state; unusable lines are written apart."""
    job = CanDiagnosis(spark, data_dir, head_lines=None)
    materialize(spark, _line_rejects(job), "can-history-rejects")
    signals = [r for r in job.catalogue_rows if r["kept"] and r["frame_id"] != can.IDENT_FRAME]
    merged = job.stage(timeseries.merge_by_millisecond(job.signals), "can-history-readings")
    rows = history.readings_and_grid(merged, [r["signal"] for r in signals], round(step_seconds * 1000))
    return history.signal_history(job.stage(rows, "can-history-grid"), signals)


def charging_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging sessions of every whole log: duration, energy and fault stops; unusable lines are written apart."""
    job = CanDiagnosis(spark, data_dir, head_lines=None)
    materialize(spark, _line_rejects(job), "charging-session-rejects")
    frames = job.decoded.where(F.col("frame_id") == can.OUTPUT_FRAME).select(
        "log_id", "seq", "ts",
        _signal("DcVoltage")["value"].alias("voltage"),
        _signal("DcCurrent")["value"].alias("current"),
        _signal("OutputState")["label"].alias("state"),
    )
    sessions = history.charging_sessions(job.stage(frames, "charging-frames"))
    return sessions.join(job.serials, "log_id", "left").select(
        "log_id", "session_no", "serial", "start_ts", "end_ts", "n_frames", "energy_kwh", "fault_stops"
    )


ship_by_value(__name__)


def log_types_job(spark: SparkSession, data_dir: str, most_columns: int = 500) -> DataFrame:
    """Infer the type of every column of every uploaded log, and write all logs as one typed table.

    Returns one row per log and header field: its own type, the usual type of
    that name over all logs and how many of its values do not fit.  The typed
    table has a column for each of the ``most_columns`` most frequent names;
    rarer ones stay text.  It is written once and named ``typed_can_logs`` in
    the session, beside ``can_log_misfits`` with the place and text of every
    value that does not fit.
    """
    use_utc(spark)
    lines = materialize(spark, can.distinct_lines(read_table(spark, data_dir, "can_lines")), "type-lines")
    headers = materialize(spark, can.headers(lines), "type-headers")
    rows = log_types.data_lines(lines, headers)
    report = materialize(spark, log_types.column_types(rows, headers), "log-types")
    names = report.where("usual_type IS NOT NULL").groupBy("name").agg(F.first("usual_type").alias("type"), F.count("*").alias("logs"))
    usual = {r["name"]: r["type"] for r in names.orderBy(F.desc("logs"), "name").limit(most_columns).collect()}
    table = materialize(spark, log_types.typed_rows(rows, usual), "typed-logs")
    table.drop("misfits").createOrReplaceTempView("typed_can_logs")
    table.select("log_id", "line_no", F.inline("misfits")).createOrReplaceTempView("can_log_misfits")
    return report

"""Word counts and game-score totals.

Counting is a plain ``groupBy``: partial aggregation combines counts inside
each task before the shuffle, so a word or user holding a large share of
all rows costs one partial row per task, not one shuffled row per occurrence.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.operators.evaluate import compute_once
from voltline.functions.text import ASCII_WORD, csv_field_value, csv_prefix_pattern, long_or_null, tokens


def tokenize(lines: DataFrame, keys: list[str], line: str = "line", pattern: str = ASCII_WORD) -> DataFrame:
    """One row per token occurrence: the key columns, ``position`` (0-based) and ``token``."""
    return lines.select(*keys, F.posexplode(tokens(F.col(line), pattern)).alias("position", "token"))


def word_count(lines: DataFrame, line: str = "line", pattern: str = ASCII_WORD) -> DataFrame:
    """Case-sensitive occurrences per distinct token: ``word``, ``count``."""
    words = lines.select(F.explode(tokens(F.col(line), pattern)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def format_word_counts(counts: DataFrame) -> DataFrame:
    """``word: count`` text lines."""
    return counts.select(F.concat(F.col("word"), F.lit(": "), F.col("count").cast("string")).alias("value"))


_GAME_PATTERN = csv_prefix_pattern(4)


def parse_game_events(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``user,team,score,epoch_ms,...`` CSV lines.

    Adds ``user``, ``team``, ``score`` (bigint), ``epoch_ms``, ``timestamp`` (epoch seconds,
    double) and ``parsed`` (false for lines that are not valid events, whose
    other fields are then null).  Fields after the fourth are ignored.
    """
    text = F.col(line)
    raw = [F.regexp_extract(text, _GAME_PATTERN, i) for i in range(1, 5)]
    staged = lines.withColumns(
        {"_matched": text.rlike(_GAME_PATTERN), "_f3": csv_field_value(raw[2]), "_f4": csv_field_value(raw[3])}
    )
    staged = staged.withColumns({"_score": long_or_null(F.col("_f3")), "_ms": long_or_null(F.col("_f4"))})
    ok = F.coalesce(F.col("_matched") & F.col("_score").isNotNull() & F.col("_ms").isNotNull(), F.lit(False))
    return compute_once(
        staged,
        {
            "parsed": ok,
            "user": F.when(ok, csv_field_value(raw[0])),
            "team": F.when(ok, csv_field_value(raw[1])),
            "score": F.when(ok, F.col("_score")),
            "epoch_ms": F.when(ok, F.col("_ms")),
            "timestamp": F.when(ok, F.col("_ms").cast("double") / F.lit(1000.0)),
        },
        drop=("_matched", "_f3", "_f4", "_score", "_ms"),
    )


def sum_score_by(events: DataFrame, field: str) -> DataFrame:
    """Total score per distinct value of ``field`` (exact text), as ``total_score``."""
    return events.groupBy(field).agg(F.sum("score").alias("total_score"))


def rank_teams(events: DataFrame, limit: Decimal = Decimal("2.5")) -> DataFrame:
    """Teams of each UTC day by score, without users whose day score is suspiciously high.

    A user is suspicious on a day when the day score exceeds ``limit`` times
    the mean day score of that day's users, compared exactly.  Scores are
    summed per user and team before anything is joined, so a busy user or team
    is a few rows.
    """
    day = F.expr("epoch_ms div 86400000 - if(epoch_ms % 86400000 < 0, 1, 0)")
    sums = events.groupBy(day.alias("day"), "user", "team").agg(F.sum("score").alias("score"))
    users = sums.groupBy("day", "user").agg(F.sum("score").alias("total"))
    days = users.groupBy("day").agg(F.sum("total").alias("all"), F.count("*").alias("n"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    high = exact("total") * F.col("n").cast("decimal(12,0)") > F.lit(limit) * exact("all")
    judged = users.join(days, "day").select("day", "user", high.alias("high"))
    part = lambda wanted: F.coalesce(F.sum(F.when(F.col("high") == wanted, F.col("score"))), F.lit(0))
    teams = sums.join(judged, ["day", "user"]).groupBy("day", "team").agg(part(False).alias("team_score"), part(True).alias("removed_score"))
    return teams.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("team_score"))))


def count_parse_errors(parsed: DataFrame) -> DataFrame:
    """Single row: ``lines``, ``parsed`` and ``parse_errors``."""
    return parsed.agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("parsed")).alias("parsed")
    ).withColumn("parse_errors", F.col("lines") - F.col("parsed"))


def format_user_totals(totals: DataFrame) -> DataFrame:
    """``user: U, total_score: N`` text lines."""
    return totals.select(
        F.concat(F.lit("user: "), F.col("user"), F.lit(", total_score: "), F.col("total_score").cast("string")).alias(
            "value"
        )
    )


def spread_event_time(lines: DataFrame, lo: int, hi: int, time_col: str = "event_time", keys=("source", "line_no"), line="line") -> DataFrame:
    """Give rows without an event time a repeatable whole second in ``[lo, hi]``.

    The second is a hash of the row's key and content, so reruns and any
    partitioning agree; existing times are kept.  Adds ``assigned``.
    """
    h = F.xxhash64(*[F.col(k) for k in keys], F.col(line))
    second = F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))
    return lines.withColumns(
        {
            "assigned": F.col(time_col).isNull(),
            time_col: F.coalesce(F.col(time_col), F.timestamp_seconds(second)),
        }
    )

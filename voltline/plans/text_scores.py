"""Word counts over the text corpus and score totals over game event lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions.text import UNICODE_WORD
from voltline.operators import text
from voltline.plans.common import materialize
from voltline.session import run_dir, use_utc
from voltline.sources.tables import read_table
from voltline.sources.text import write_text_shards

_log = logging.getLogger(__name__)

#: Earliest and latest second (epoch) given to corpus lines without an event time.
SPREAD_MIN, SPREAD_MAX = 0, 10_000

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNT_UNICODE_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[\\p{L}\\p{N}_'']+')) AS word FROM corpus_lines)
GROUP BY word
"""

TOKENIZE_ASCII_SQL = """
SELECT source, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT source, line_no, regexp_extract_all(line, '[A-Za-z'']+') AS t FROM corpus_lines)
"""

_FIELD = "(\"(?:[^\"]|\"\")*(?:\"[^,]*)?|[^,\"][^,]*|)"
_GAME_LINE = "^" + ",".join([_FIELD] * 4) + "(?:,.*)?$"

_PARSED_GAME_SQL = f"""
WITH f AS (
  SELECT regexp_matches(line, '{_GAME_LINE}') AS m,
         regexp_extract(line, '{_GAME_LINE}', 1) AS f1,
         regexp_extract(line, '{_GAME_LINE}', 2) AS f2,
         regexp_extract(line, '{_GAME_LINE}', 3) AS f3,
         regexp_extract(line, '{_GAME_LINE}', 4) AS f4
  FROM game_lines
), v AS (
  SELECT m,
    CASE WHEN f1 LIKE '"%' THEN replace(regexp_extract(f1, '^"((?:[^"]|"")*)', 1), '""', '"')
         || regexp_extract(f1, '^"(?:[^"]|"")*"(.*)$', 1) ELSE f1 END AS user,
    CASE WHEN f2 LIKE '"%' THEN replace(regexp_extract(f2, '^"((?:[^"]|"")*)', 1), '""', '"')
         || regexp_extract(f2, '^"(?:[^"]|"")*"(.*)$', 1) ELSE f2 END AS team,
    CASE WHEN f3 LIKE '"%' THEN replace(regexp_extract(f3, '^"((?:[^"]|"")*)', 1), '""', '"')
         || regexp_extract(f3, '^"(?:[^"]|"")*"(.*)$', 1) ELSE f3 END AS s3,
    CASE WHEN f4 LIKE '"%' THEN replace(regexp_extract(f4, '^"((?:[^"]|"")*)', 1), '""', '"')
         || regexp_extract(f4, '^"(?:[^"]|"")*"(.*)$', 1) ELSE f4 END AS s4
  FROM f
), p AS (
  SELECT user, team,
    CASE WHEN regexp_matches(s3, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(s3) AS BIGINT) END AS score,
    CASE WHEN regexp_matches(s4, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(s4) AS BIGINT) END AS ms,
    m
  FROM v
)
"""

SUM_SCORE_BY_TEAM_SQL = (
    _PARSED_GAME_SQL
    + "SELECT team, sum(score) AS total_score FROM p WHERE m AND score IS NOT NULL AND ms IS NOT NULL GROUP BY team"
)

USER_SCORE_SQL = (
    _PARSED_GAME_SQL
    + "SELECT user, sum(score) AS total_score FROM p WHERE m AND score IS NOT NULL AND ms IS NOT NULL GROUP BY user"
)

COUNT_PARSE_ERRORS_SQL = (
    _PARSED_GAME_SQL
    + """SELECT count(*) AS lines,
       count(*) FILTER (WHERE m AND score IS NOT NULL AND ms IS NOT NULL) AS parsed,
       count(*) - count(*) FILTER (WHERE m AND score IS NOT NULL AND ms IS NOT NULL) AS parse_errors
FROM p"""
)


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "corpus_lines")


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.parse_game_events(read_table(spark, data_dir, "game_lines"))


def tokenize_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII word tokens of every corpus line with their position in the line."""
    return text.tokenize(_corpus(spark, data_dir), ["source", "line_no"])


def tokenize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicode word tokens of every corpus line with their position in the line."""
    return text.tokenize(_corpus(spark, data_dir), ["source", "line_no"], pattern=UNICODE_WORD)


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive counts of Unicode word tokens over the whole corpus."""
    return text.word_count(_corpus(spark, data_dir), pattern=UNICODE_WORD)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ASCII word tokens over the corpus and write ``word: count`` lines.

    The counts are written once as a table; the text lines are rendered from
    it, and the returned DataFrame reads it back.
    """
    counts = materialize(spark, text.word_count(_corpus(spark, data_dir)), "word-counts")
    write_text_shards(text.format_word_counts(counts), run_dir(spark, "word-count-text"))
    return counts


def parse_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game events parsed from CSV lines; lines that fail are left out (see count_parse_errors)."""
    return _games(spark, data_dir).where("parsed").select("user", "team", "score", "timestamp")


def count_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, parsed and rejected game line counts."""
    return text.count_parse_errors(_games(spark, data_dir))


def sum_score_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per team."""
    return text.sum_score_by(parse_game_events(spark, data_dir), "team")


def user_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum scores per user, count parse errors and write ``user: U, total_score: N`` lines.

    Parsing runs once: the parsed events feed the totals and the error count
    through one written table.
    """
    games = read_table(spark, data_dir, "game_lines")
    lines = games.select(F.col("line"))
    parsed = materialize(spark, text.parse_game_events(lines).select("user", "score", "parsed"), "game-events")
    totals = materialize(spark, text.sum_score_by(parsed.where("parsed"), "user"), "user-totals")
    errors = materialize(spark, text.count_parse_errors(parsed), "game-parse-errors").first()
    _log.info("game lines: %d, parse errors: %d", errors["lines"], errors["parse_errors"])
    write_text_shards(text.format_user_totals(totals), run_dir(spark, "user-score-text"))
    return totals


def team_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's teams by score, leaving out users with a suspiciously high day score."""
    parsed = materialize(spark, _games(spark, data_dir).select("user", "team", "score", "epoch_ms", "parsed"), "game-events")
    errors = text.count_parse_errors(parsed).first()
    _log.info("game lines: %d, parse errors: %d", errors["lines"], errors["parse_errors"])
    return text.rank_teams(parsed.where("parsed"))


def assign_spread_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines with a repeatable pseudo-random event time where they had none."""
    lines = _corpus(spark, data_dir)
    out = text.spread_event_time(lines, SPREAD_MIN, SPREAD_MAX)
    return out.select("source", "line_no", "assigned", "event_time")

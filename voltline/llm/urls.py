"""URL filter: fixed host and path rules, and a character language model for the rest.

URLs that the rules accept and reject train two smoothed variable-order
Markov models.  Any other URL is judged by the difference of its
log-likelihoods per character, against a threshold set on accepted URLs the
models have not seen.  Everything is DataFrame work: character sequences are
counted, joined and summed, so the models grow with the crawl and are never
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.llm.common import staged
from voltline.operators.evaluate import compute_once

#: (verdict, host, path start); the longest rule that fits wins.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Characters of context the models use at most.
ORDER = 4
#: Weight of the shorter context in a longer one's estimate.
SMOOTHING = 2.0
#: Share of accepted URLs that the model may refuse.
LOSS = 0.01


def url_parts(url: Column) -> Column:
    """Struct of ``host`` (A-Z in lower case) and ``path``; both empty without ``://``."""
    split = "^(?s:.*?)://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, split, i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.struct(F.translate(part(1), upper, upper.lower()).alias("host"), part(2).alias("path"))


def matched_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of the longest fitting rule's ``rule`` text and ``verdict``; null fields if none fits."""
    chosen = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _grams(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and every character of ``target`` with its context (``window``), one row each.

    The text starts after a padding of ``ORDER`` line starts.
    """
    padded = F.concat(F.lit("\n" * ORDER), F.col("target"))
    at = F.explode(F.sequence(F.lit(1), F.length("target"))).alias("at")
    return df.where(F.length("target") > 0).select(*keep, padded.alias("padded"), at).select(
        *keep, F.substring("padded", F.col("at"), F.lit(ORDER + 1)).alias("window")
    )


def train(labelled: DataFrame) -> DataFrame:
    """``(gram, ratio)``: log P(last character | the ones before) of accepted over rejected URLs.

    ``labelled`` has ``target`` and ``accepted``.  Each context's estimate is
    blended with that of the context one character shorter, down to single
    characters, so rare contexts lean on what is better known.
    """
    sums = [F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("yes"), F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("n"))).alias("no")]
    windows = _grams(labelled, "accepted").groupBy("accepted", "window").agg(F.count("*").alias("n"))
    grams = windows.select("accepted", "n", F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("len"), "window")
    grams = grams.select("accepted", "n", "len", F.expr("right(window, len)").alias("gram"))
    counts = staged(grams.groupBy("len", "gram").agg(*sums), "url-grams")
    model, lower = None, None
    for length in range(1, ORDER + 2):
        level = counts.where(F.col("len") == length).withColumn("context", F.expr("left(gram, len - 1)"))
        if length == 1:
            totals = level.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
            level = level.join(totals, "context").withColumn("low_yes", F.lit(1 / 256)).withColumn("low_no", F.lit(1 / 256))
        else:
            totals = level.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
            shorter = lower.select(F.col("gram").alias("tail"), F.col("p_yes").alias("low_yes"), F.col("p_no").alias("low_no"))
            level = level.join(totals, "context").join(shorter, F.expr("right(gram, len - 1)") == F.col("tail"))
        p = lambda side: ((F.col(side) + SMOOTHING * F.col(f"low_{side}")) / (F.col(f"all_{side}") + SMOOTHING)).alias(f"p_{side}")
        lower = staged(level.select("gram", p("yes"), p("no")), "url-model")
        rows = lower.select("gram", (F.log("p_yes") - F.log("p_no")).alias("ratio"))
        model = rows if model is None else model.union(rows)
    return model


def score(targets: DataFrame, model: DataFrame) -> DataFrame:
    """``(target, score)``: mean log-likelihood ratio per character of each distinct ``target``.

    Every character uses the longest context the models know; characters they
    have never seen, and so empty targets, add 0.
    """
    targets = targets.select("target").distinct()
    parts = _grams(targets, "target").groupBy("target", "window").agg(F.count("*").alias("n"))
    tails = parts.select("window").distinct().select("window", F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("len"))
    tails = tails.select("window", "len", F.expr("right(window, len)").alias("gram"))
    known = tails.join(model, "gram").groupBy("window").agg(F.max_by("ratio", "len").alias("ratio"))
    summed = parts.join(known, "window").groupBy("target").agg(F.sum(F.col("ratio") * F.col("n")).alias("total"))
    return targets.join(summed, "target", "left").select(
        "target", (F.coalesce("total", F.lit(0.0)) / F.greatest(F.length("target"), F.lit(1))).alias("score")
    )


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages(page_id, url)``.

    ``score`` is null where a rule decides.  A null URL, or one without a
    host, is judged by the model as an empty text.  Without any accepted URL to
    set the threshold on, it is 0.
    """
    parts = compute_once(pages.select("page_id", "url"), {"_url": url_parts(F.col("url"))}).select("page_id", "_url.*")
    parts = compute_once(parts, {"_rule": matched_rule(F.col("host"), F.col("path"), rules)})
    rows = staged(parts.select("page_id", "host", "path", "_rule.*", F.concat("host", "path").alias("target")), "urls")
    labelled = rows.where("rule is not null").select("target", (F.col("verdict") == "allow").alias("accepted")).distinct()
    held_out = F.pmod(F.xxhash64("target"), F.lit(5)) == 0
    model = staged(train(labelled.where(~held_out)), "url-ratios")
    wanted = rows.where("rule is null").select("target", F.lit(False).alias("accepted")).union(labelled.where(held_out & F.col("accepted")))
    scores = staged(score(wanted, model), "url-scores")
    seen = labelled.where(held_out & F.col("accepted")).join(scores, "target")
    threshold = seen.agg(F.percentile_approx("score", LOSS, 10_000)).first()[0] or 0.0
    judged = rows.join(scores.withColumnRenamed("target", "judged"), F.col("rule").isNull() & (F.col("target") == F.col("judged")), "left")
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")

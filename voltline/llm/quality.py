"""Quality rules whose cutoffs carry a proven limit on good documents lost.

Each rule compares one share of a text (symbols, repeated words, repeated
lines, capitals) with a cutoff.  Cutoffs are not set by hand: documents
labelled good are the holdout, and a cutoff is used in a stratum only if the
exact binomial bound on its false rejections stays under the allowed risk.
The candidate cutoffs are fixed beforehand and tested from the mildest on, so
that order needs no correction; the strata and rules are corrected for by
dividing the error probability among them.  Everything is a DataFrame
expression; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.llm.common import let, packed, row_key, staged, words
from voltline.operators.evaluate import compute_once

#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 8
#: Share of a text each rule looks at; larger is worse.
RULES = {
    "symbol_share": "n_symbols / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "line_share": "n_dup_lines / n_lines",
    "capital_share": "n_capitals / word_chars",
}
#: Candidate cutoffs, fixed before any label is seen.
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.8]


def repeated_words(hashes: Column) -> Column:
    """Words covered by windows (given by their hashes, in order) that occur at least twice."""

    def covered(pairs: Column) -> Column:
        def again(pair: Column, i: Column) -> Column:
            same = lambda k: F.coalesce(F.get(pairs, k)["hash"] == pair["hash"], F.lit(False))
            return F.when(same(i - 1) | same(i + 1), pair["at"])

        starts = F.array_sort(F.filter(F.transform(pairs, again), lambda at: at.isNotNull()))
        new = lambda s: F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(let(starts, new), F.lit(0).cast("long"), lambda total, n: total + n)

    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(placed, covered))


def text_stats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts the rules use; the columns of ``docs`` with those names are replaced.

    A null or blank text has no words and every count 0.  Repeats are found by
    64-bit window hashes inside one row, so a long text is sorted, never paired.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    df = compute_once(docs, {
        "_words": words(F.col(text_col)),
        "_lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")).cast("long"),
    })
    each = F.transform("_words", lambda w: F.xxhash64(w))
    at = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(1), F.size("_words") - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    df = compute_once(df, {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": let(each, lambda h: F.transform(at, lambda i: F.xxhash64(F.slice(h, i, WINDOW)))),
    }, drop=("_words", "_lines"))
    return compute_once(df, {"n_repeat_words": repeated_words(F.col("_windows"))}, drop=("_windows",))


def base_failed() -> Column:
    """The fixed rule: under 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def most_failures(n: Column, risk: float, error: float) -> Column:
    """The largest k with P(Binomial(n, risk) <= k) <= error; -1 if there is none.

    With k or fewer false rejections among n good documents, a true rate above
    ``risk`` is ruled out with confidence 1 - error.
    """
    odds = math.log(risk / (1 - risk))
    start = F.struct((n * math.log(1 - risk)).alias("log"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("k"))

    def step(state: Column, i: Column) -> Column:
        total = state["sum"] + F.exp(state["log"])
        return F.struct(
            (state["log"] + F.log(F.greatest(n - i, F.lit(1e-9)) / (i + 1)) + odds).alias("log"),
            total.alias("sum"),
            F.when(total <= error, i).otherwise(state["k"]).alias("k"),
        )

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * risk)), start, step, lambda state: state["k"])


def safe_cutoffs(stats: DataFrame, labels: DataFrame, stratum: str, risk: float, error: float) -> DataFrame:
    """Per stratum the lowest proven cutoff of each rule, null where none is proven.

    ``stats`` has one row per document with the counts; ``labels`` has
    ``doc_id`` and ``quality`` (1: good).  Rules share the allowed risk, so
    together they reject at most ``risk`` of the good documents.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    base = stats.where(~base_failed()).join(good, "doc_id", "left_semi")
    counts = [F.count("*").alias("n")]
    for rule, share in RULES.items():
        counts += [F.count_if(F.expr(share) > c).alias(f"{rule}{i}") for i, c in enumerate(CUTOFFS)]
    per = base.groupBy(F.col(stratum).alias("stratum")).agg(*counts)
    tests = len(RULES) * max(1, per.count())
    per = compute_once(per, {"most": most_failures(F.col("n"), risk / len(RULES), error / tests)})
    # False rejections only fall as the cutoff rises, so the first that fits has only proven ones above it.
    return per.select("stratum", *[
        F.coalesce(*[F.when(F.col(f"{rule}{i}") <= F.col("most"), F.lit(c)) for i, c in enumerate(CUTOFFS)]).alias(f"{rule}_cutoff")
        for rule in RULES
    ])


def judge(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, error: float = 0.05
) -> DataFrame:
    """One row per document: ``doc_id``, its text's hash, the counts, ``base_failed`` and ``kept``.

    Strata without enough labelled documents to prove a cutoff, the null
    stratum included, keep all that the fixed rule keeps.
    """
    rows = docs.select("doc_id", "text", F.col(stratum).alias("stratum"), row_key().alias("row"))
    stats = staged(text_stats(rows).drop("text"), "text-stats")
    cutoffs = staged(safe_cutoffs(stats, labels, "stratum", risk, error), "cutoffs")
    judged = stats.alias("s").join(cutoffs.alias("c"), F.expr("s.stratum <=> c.stratum"), "left")
    over = [F.coalesce(F.expr(share) > F.col(f"{rule}_cutoff"), F.lit(False)) for rule, share in RULES.items()]
    fails = base_failed()
    return judged.select("s.*", fails.alias("base_failed"), (~fails & ~F.greatest(*over)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, all columns as they are."""
    bad = judge(docs, labels, **options).where("not kept").select("row").distinct()
    return packed(docs).join(bad, F.col("key").eqNullSafe(F.col("row")), "left_anti").select("doc.*")

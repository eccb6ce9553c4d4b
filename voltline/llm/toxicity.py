"""Toxicity scores from a weighted lexicon, matched after undoing disguises.

Texts are folded first: lower case, look-alike letters of other scripts and
digit substitutions turned into Latin letters, punctuation into spaces.  An
Aho-Corasick automaton then finds every lexicon entry in one pass.  Entries are
word beginnings with a weight, learned from labelled documents; longer phrases
that are harmless cancel the entries inside them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.llm.common import staged
from voltline.session import ship_by_value

ship_by_value(__name__)

#: Cyrillic and Greek letters that look like Latin ones, and the letters they look like.
LOOKALIKES = ("аеорсухіјѕԁɡӏαεορτυνικ", "aeopcyxijsdgiaeoptuvik")
#: Digits and signs that stand for letters, and those letters.
SUBSTITUTES = ("013457@$", "oieastas")
#: Lengths of word beginnings that can become lexicon entries.
ENTRY_LENGTHS = range(3, 13)
#: Log-likelihood by which an entry's texts must differ from chance; enough for millions of candidates.
EVIDENCE = 16.0


def fold_table() -> dict[int, str]:
    table = {i: " " for i in range(128) if not chr(i).isalnum()}
    for signs, letters in (LOOKALIKES, SUBSTITUTES):
        table |= str.maketrans(signs, letters)
    return table


@dataclass(frozen=True)
class Lexicon:
    """``entries``: weight by word beginning; ``exceptions``: folded phrases in which entries do not count.

    ``slope`` and ``offset`` turn the length-normalised weight into a probability.
    """

    entries: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = -2.0


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.entries.items():
        found.add_word(f" {entry}", (len(entry), weight))
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
    found.make_automaton()
    return found if len(found) else None


def weight_rate(text: str | None, table: dict[int, str], found: ahocorasick.Automaton | None) -> float:
    """Log of the matched weight per thousand words of a text; 0 for a text without matches."""
    if not text or found is None:
        return 0.0
    folded = f" {text.lower().translate(table)} "
    hits, safe = [], []
    for end, (size, weight) in found.iter(folded):
        (hits if weight else safe).append((end - size + 1, end, weight))
    total = sum(w for i, j, w in hits if not any(a <= i and j <= b for a, b, _ in safe)) if safe else sum(h[2] for h in hits)
    return math.log1p(1000 * total / max(20, len(folded.split()))) if total else 0.0


def _count_terms(rows: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word beginning and each whole word (ending in a space) occurs."""
    table = fold_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found = set((text.as_py() or "").lower().translate(table).split())
                counts[toxic].update({w[:n] for w in found for n in ENTRY_LENGTHS if n <= len(w)} | {f"{w} " for w in found})
            for toxic, seen in counts.items():
                names = list(seen)
                for i in range(0, len(names), 50_000):
                    part = names[i : i + 50_000]
                    yield pa.RecordBatch.from_pydict({"term": pa.array(part, pa.string()), "toxic": pa.array([toxic] * len(part), pa.int32()), "n": pa.array([seen[t] for t in part], pa.int64())})

    terms = rows.select("text", "toxic").mapInArrow(run, "term string, toxic int, n long")
    return terms.groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 1, 0).otherwise(F.col("n"))).alias("fine"),
    )


def choose_entries(counts: dict[str, tuple[int, int]], bad: int, fine: int, least: float) -> Lexicon:
    """The shortest telling word beginnings, each extended as long as nearly all its toxic texts still match."""
    weight = {t: math.log((b + 0.5) / (bad + 1)) - math.log((f + 0.5) / (fine + 1)) for t, (b, f) in counts.items()}
    longer: dict[str, int] = {}
    for term, (b, _) in counts.items():
        if not term.endswith(" "):
            longer[term[:-1]] = max(longer.get(term[:-1], 0), b)
    entries: dict[str, float] = {}
    for term in sorted((t for t in counts if not t.endswith(" ")), key=lambda t: (len(t), t)):
        telling = weight[term] >= least and longer.get(term, 0) < 0.95 * counts[term][0]
        if telling and not any(term[:n] in entries for n in range(1, len(term))):
            entries[term] = weight[term]
    safe = {t[:-1] for t, (_, f) in counts.items() if t.endswith(" ") and f > 1 and weight[t] < 0 and any(t[:n] in entries for n in range(1, len(t)))}
    return Lexicon(entries, frozenset(safe))


def fit_curve(rates: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve through counted rates."""
    x, beta = np.stack([rates, np.ones_like(rates)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.01])
        beta += np.linalg.solve(hessian, x.T @ (n * (toxic - p)) - np.array([0.1, 0.01]) * beta)
    return float(beta[0]), float(beta[1])


def learn(labelled: DataFrame, max_texts: int = 20_000, least: float = 3.0, exceptions: frozenset[str] = frozenset()) -> Lexicon:
    """Lexicon from ``labelled(doc_id, text, toxic)``.

    About ``max_texts`` documents, drawn by a hash of the id, are enough to
    fit it; with fewer, all are used.  Rows with a null label are left out.
    Without both kinds of label the lexicon is empty and every score is low.
    """
    labelled = labelled.where("toxic in (0, 1)")
    share = min(1.0, max_texts / max(1, labelled.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = staged(labelled.where(drawn).select("text", "toxic"), "toxic-sample")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, fine = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not fine:
        return Lexicon({}, exceptions)
    counts = staged(_count_terms(rows), "toxic-terms")
    rate = (F.col("bad") + 0.5) / (bad + 1) / ((F.col("fine") + 0.5) / (fine + 1))
    all_seen, base = F.col("bad") + F.col("fine"), bad / (bad + fine)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / all_seen / expected)).otherwise(0.0)
    evidence = part(F.col("bad"), base) + part(F.col("fine"), 1 - base)
    telling = counts.where((evidence >= EVIDENCE) & (F.log(rate) >= least))
    found = {r["term"]: (r["bad"], r["fine"]) for r in telling.collect()}
    chosen = choose_entries(found, bad, fine, least)
    if chosen.entries:
        within = F.regexp_extract("term", "^(" + "|".join(sorted(chosen.entries)) + ")", 1) != ""
        found |= {r["term"]: (r["bad"], r["fine"]) for r in counts.where("fine > 1 and term like '% '").where(within).collect()}
        chosen = choose_entries(found, bad, fine, least)
    lexicon = Lexicon(chosen.entries, chosen.exceptions | exceptions)
    curve = rates(rows, lexicon, ["toxic"]).groupBy(F.round("rate", 2).alias("rate"), "toxic").count().toPandas()
    slope, offset = fit_curve(curve["rate"].to_numpy(float), curve["toxic"].to_numpy(float), curve["count"].to_numpy(float))
    return Lexicon(lexicon.entries, lexicon.exceptions, slope, offset)


def rates(docs: DataFrame, lexicon: Lexicon, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns and the ``rate`` of matched weight of each whole text."""
    table = fold_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(lexicon)
        for batch in batches:
            rate = pa.array([weight_rate(t.as_py(), table, found) for t in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], rate], [*keep, "rate"])

    rows = docs.select(F.col(text_col).alias("_text"), *keep)
    return rows.mapInArrow(run, ", ".join([f"`{c}` {t}" for c, t in rows.dtypes[1:]] + ["rate double"]))


def score(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``score``, the probability (0 to 1) that each text is toxic; null texts count as empty."""
    chance = 1 / (1 + F.exp(-(F.col("rate") * lexicon.slope + lexicon.offset)))
    return rates(docs, lexicon, keep).select(*keep, chance.alias("score"))

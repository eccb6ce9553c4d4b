"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The field tags every token of a line, plain words too, as beginning a secret,
continuing one or being outside.  It looks at the token's shape, the word and
signs around it and how much of the file looks like settings or code, and
decodes each line by Viterbi.  It learns from the spans that the patterns find.
As those know few words and forms, part of the samples hide the word before a
token, and part of the secrets are replaced by invented ones of other forms.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.llm.common import staged
from voltline.session import ship_by_value

ship_by_value(__name__)

#: Kinds of pattern, in their order at equal starts.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Tokens and what lies between them; a line feed between two tokens ends a chain.
TOKEN = re.compile(r"([\w+/-]+)")
SIGNS = "+/_-"
#: Values of each kind of feature: shape, changes, variety, word before, sign before, sign after, kind of file.
SIZES = (128, 64, 64, 1024, 64, 64, 32)
FIRST = np.cumsum((0, *SIZES[:-1]))
#: Characters of the shortest secret.
LEAST = 8
#: Tokens per chain in training; longer lines are cut there, never inside a secret.
CHAIN = 16
#: One in so many training chains without a secret is used, and counts as many.
THINNED = 8
#: Disguised copies of every secret, with so many characters around them.
COPIES, NEARBY = 8, 80
#: Tokens whose features a worker remembers.
REMEMBERED = 500_000
OUTSIDE, BEGIN, INSIDE = range(3)

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of the fixed patterns; a match that is too short still uses up its characters."""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Shapes(dict):
    """The features of a token by itself, packed into one number: shape and length, changes of kind, variety, and its hash as a word."""

    def __missing__(self, token: str) -> int:
        kinds = [2 if c.isupper() else 4 if c.isdigit() else 8 if c in SIGNS else 1 for c in token]
        changes = sum(a != b for a, b in zip(kinds[1:], kinds[2:]))  # a capital at the start is no change
        shape = sum(set(kinds)) * 8 + int(np.searchsorted((4, 8, 12, 16, 24, 32, 48), len(token), "right"))
        variety = min(31, len(set(token))) + 32 * (kinds[0] == 2)
        word = zlib.crc32(token.lower().encode()) % (SIZES[3] - 1) + 1
        self[token] = found = shape | min(63, changes) << 7 | variety << 13 | word << 19
        return found


class Gaps(dict):
    """What stands between two tokens: the sign before the next, the sign after the last, and whether a line ends."""

    def __missing__(self, gap: str) -> int:
        self[gap] = found = ord(gap.rstrip(" ")[-1:] or " ") % 64 | ord(gap[:1] or " ") % 64 << 6 | ("\n" in gap) << 12
        return found


def file_kind(text: str) -> int:
    """How much a file looks like settings or code, by its assignments, braces and semicolons."""
    signs = sum(text.count(c) for c in "={};")
    return min(15, int(200 * signs / (len(text) + 1))) + 16 * ("\n" in text)


@dataclass
class Reader:
    """Turns texts into tokens with features; remembers tokens it has seen."""

    shapes: Shapes = field(default_factory=Shapes)
    gaps: Gaps = field(default_factory=Gaps)

    def read(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The text in parts (gaps and tokens in turn), the features of every token, and which tokens start a line."""
        if len(self.shapes) > REMEMBERED:
            self.shapes.clear()
        if len(self.gaps) > REMEMBERED:
            self.gaps.clear()
        parts = TOKEN.split(text)
        n = len(parts) // 2
        own = np.fromiter(map(self.shapes.__getitem__, parts[1::2]), np.int64, n)
        gaps = np.fromiter(map(self.gaps.__getitem__, parts[::2]), np.int64, n + 1)
        starts = gaps[:-1] >> 12 > 0
        starts[:1] = True
        before = np.where(starts, 0, np.concatenate([[0], own[:-1] >> 19])[:n])
        values = (own & 127, own >> 7 & 63, own >> 13 & 63, before, gaps[:-1] & 63, gaps[1:] >> 6 & 63, np.full(n, file_kind(text)))
        return parts, np.stack(values, 1) + FIRST, starts


def places(parts: list[str]) -> np.ndarray:
    """Where every part of a text starts, and its end."""
    return np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])


@dataclass
class Chains:
    """Training chains of equal length: features, tags and how much each chain counts."""

    found: np.ndarray
    tags: np.ndarray
    weight: np.ndarray


def fit(groups: list[Chains], steps: int = 150, decay: float = 1e-7) -> tuple[np.ndarray, np.ndarray]:
    """Weights ``(feature, tag)`` and transitions ``(tag, tag)`` of greatest regularised likelihood.

    Gradients come from the forward-backward sums.  Without any secret among
    the chains the field tags nothing.
    """
    weights = np.zeros((sum(SIZES), 3))
    moves = np.array([[0.0, -4.0, -8.0], [0.0, -4.0, -2.0], [0.0, -4.0, -2.0]])  # secrets are rare
    if not any(g.tags.any() for g in groups):
        weights[:, OUTSIDE] = 1.0
        return weights, np.zeros((3, 3))
    total, speed = sum(g.weight.sum() for g in groups), [np.full_like(weights, 1e-10), np.full_like(moves, 1e-10)]
    for step in range(steps):
        up, turn = -decay * weights, -decay * moves
        for g in groups:
            n, size = g.tags.shape
            score = weights[g.found].sum(2)
            ahead, back = np.empty((n, size, 3)), np.zeros((n, size, 3))
            ahead[:, 0] = score[:, 0] + moves[OUTSIDE]
            for i in range(1, size):
                ahead[:, i] = score[:, i] + np.logaddexp.reduce(ahead[:, i - 1, :, None] + moves, axis=1)
            for i in range(size - 2, -1, -1):
                back[:, i] = np.logaddexp.reduce(moves + (score[:, i + 1] + back[:, i + 1])[:, None, :], axis=2)
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
            counts = g.weight[:, None, None] / total
            miss = (np.eye(3)[g.tags] - np.exp(ahead + back - whole[:, None, None])) * counts
            for tag in range(3):
                up[:, tag] += np.bincount(g.found.ravel(), np.repeat(miss[:, :, tag].ravel(), len(SIZES)), len(weights))
            turn[OUTSIDE] += miss[:, 0].sum(0)
            for i in range(1, size):
                pair = np.exp(ahead[:, i - 1, :, None] + moves + (score[:, i] + back[:, i])[:, None, :] - whole[:, None, None])
                np.add.at(turn, (g.tags[:, i - 1], g.tags[:, i]), counts[:, 0, 0])
                turn -= (pair * counts).sum(0)
        for value, change, seen in ((weights, up, speed[0]), (moves, turn, speed[1])):
            seen *= 0.9
            seen += 0.1 * change**2
            value += 0.3 * (1 - step / steps) * change / np.sqrt(seen)
    return weights, moves


def decode(score: np.ndarray, moves: np.ndarray) -> list[int]:
    """The likeliest tags of a line (Viterbi)."""
    best, came = score[0] + moves[OUTSIDE], []
    for now in score[1:]:
        ways = best[:, None] + moves
        came.append(ways.argmax(0))
        best = ways.max(0) + now
    tags = [int(best.argmax())]
    for step in reversed(came):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def tagged_spans(reader: Reader, text: str, weights: np.ndarray, moves: np.ndarray) -> list[tuple[int, int]]:
    """Secrets by the field.

    A tag inside a secret adds at most two moves to a line's score.  Lines where
    no token makes up for less than that are wholly outside and need no decoding.
    """
    parts, found, starts = reader.read(text)
    score = weights[found].sum(1)
    gain = max(0.0, float((moves - moves[OUTSIDE, OUTSIDE]).max()))
    doubtful = np.flatnonzero(score[:, 1:].max(1) - score[:, OUTSIDE] > -2 * gain) if len(score) else []
    if not len(doubtful):
        return []
    first = np.append(np.flatnonzero(starts), len(found))
    at, out = places(parts), []
    for line in np.unique(np.searchsorted(first, doubtful, "right") - 1):
        last = OUTSIDE
        for i, tag in enumerate(decode(score[first[line] : first[line + 1]], moves), int(first[line])):
            if tag != OUTSIDE:
                start, end = int(at[2 * i + 1]), int(at[2 * i + 2])
                if tag == INSIDE and last != OUTSIDE:
                    start = out.pop()[0]
                out.append((start, end))
            last = tag
    return [(start, end) for start, end in out if end - start >= LEAST]


def secret_values(text: str) -> list[tuple[int, int, int]]:
    """``(announced, start, end)`` of what the fixed patterns find: where the words before a secret begin, and the secret itself."""
    found = [(m.start(), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST]
    return sorted(found + [(m.start(), *m.span()) for p in (ACCESS, HEX) for m in p.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in found)])


def invented(draw: random.Random) -> str:
    """A made-up secret: joined words, mixed characters, hexadecimal digits, or a token with a prefix."""
    low, up, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    some = lambda signs, least, most: "".join(draw.choices(signs, k=draw.randint(least, most)))
    form = draw.randrange(5)
    if form == 0:
        return "".join(some(low, 3, 8).capitalize() for _ in range(draw.randint(2, 4)))
    if form == 1:
        return some(low + up + digits, 10, 40)
    if form == 2:
        return some(digits + "abcdef", 16, 64)
    if form == 3:
        return some(low + up + digits + SIGNS, 12, 48)
    return f"{some(low, 2, 4)}_{some(low + up + digits, 16, 40)}"


def disguised(text: str, value: tuple[int, int, int], draw: random.Random) -> tuple[str, int, int]:
    """A secret's surroundings with another secret in its place, announced by another word or by none, and where it stands."""
    announced, start, end = value
    left, right = text[:announced].rpartition("\n")[2][-NEARBY:], text[end:].partition("\n")[0][:NEARBY]
    secret, way = invented(draw), draw.random()
    if way < 0.3:
        left += text[announced:start]
    elif way < 0.7:
        words = TOKEN.findall(left + right) or ["key"]
        left += "_".join(draw.choices(words, k=draw.randint(1, 2))) + draw.choice(["=", ": ", " = ", ":", '="', ': "'])
    else:
        right = right.lstrip("\"'")
    return left + secret + right, len(left), len(left) + len(secret)


def chains(reader: Reader, text: str, spans: list[tuple[int, int]], draw: random.Random) -> Iterator[tuple[list[list[int]], list[int]]]:
    """The lines of a text as training chains; half of them hide the word before each token."""
    parts, found, starts = reader.read(text)
    at, tags, first = places(parts), np.zeros(len(found), int), 0
    for start, end in spans:
        inside = np.flatnonzero((at[1:-1:2] < end) & (at[2::2] > start))
        tags[inside] = INSIDE
        tags[inside[:1]] = BEGIN
    for i in range(1, len(tags) + 1):
        if i == len(tags) or starts[i] or (i - first >= CHAIN and tags[i] != INSIDE):
            chain = found[first:i].copy()
            if draw.random() < 0.5:
                chain[:, 3] = FIRST[3]
            yield chain.tolist(), tags[first:i].tolist()
            first = i


def samples_of(reader: Reader, text: str) -> list[tuple[list[list[int]], list[int], float]]:
    """Training chains ``(features, tags, weight)`` of a whole text: all its secrets, as they are and disguised, and some of the rest."""
    draw, values = random.Random(zlib.crc32(text.encode("utf-8", "replace"))), secret_values(text)
    out = []
    for chain, tags in chains(reader, text, [v[1:] for v in values], draw):
        if any(tags) or draw.randrange(THINNED) == 0:
            out.append((chain, tags, 1.0 if any(tags) else float(THINNED)))
    for value in values:
        for _ in range(COPIES):
            near, *span = disguised(text, value, draw)
            out += [(chain, tags, 1.0) for chain, tags in chains(reader, near, [span], draw)]
    return out


def learn(docs: DataFrame, max_announcing: int = 250, max_others: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on a sample drawn by a hash: about so many texts with a word that announces secrets, and so many others."""
    low = F.lower("text")
    announcing = F.greatest(*[F.contains(low, F.lit(w)) for w in (*ASSIGN_WORDS, "akia")])
    texts = docs.where("text is not null").select(announcing.alias("announcing"), (F.xxhash64("doc_id", F.lit(3)) / 2.0**64 + 0.5).alias("draw"), "text")
    size = {r["announcing"]: r["count"] for r in texts.groupBy("announcing").count().collect()}
    share = lambda kind, most: F.lit(most / max(1, size.get(kind, 0)))
    part = F.col("draw") < F.when(F.col("announcing"), share(True, max_announcing)).otherwise(share(False, max_others))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            found = [s for t in batch.column(0) for s in samples_of(reader, t.as_py())]
            columns = [pa.array([s[k] for s in found], kind) for k, kind in enumerate((pa.list_(pa.list_(pa.int32())), pa.list_(pa.int32()), pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["found", "tags", "weight"])

    rows = staged(texts.where(part).select("text").mapInArrow(run, "found array<array<int>>, tags array<int>, weight double"), "secret-samples")
    return fit(chains_of([tuple(r) for r in rows.collect()]))


def chains_of(samples: list[tuple[list[list[int]], list[int], float]]) -> list[Chains]:
    """Samples put together by length."""
    groups: dict[int, list] = {}
    for sample in samples:
        groups.setdefault(len(sample[1]), []).append(sample)
    return [Chains(*map(np.array, zip(*group))) for group in groups.values()]


def find(docs: DataFrame, field: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``spans`` and ``patterns``, each an array of ``(kind, start, end)``.

    ``patterns`` holds the fixed patterns' spans, ``spans`` also the field's
    that touch none of them.  Positions are code points, ends exclusive;
    null texts are empty.
    """
    weights, moves = field
    one = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    as_rows = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            fixed, both = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                new = [(a, 3, b) for a, b in tagged_spans(reader, text, weights, moves) if not any(s < b and a < e for s, _, e in spans)]
                fixed.append(as_rows(spans))
                both.append(as_rows(sorted(spans + new)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fixed, pa.list_(one)), pa.array(both, pa.list_(one))], ["doc_id", "patterns", "spans"])

    kind = "array<struct<kind string, start int, end int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, patterns {kind}, spans {kind}")

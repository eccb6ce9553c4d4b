import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltline.llm import packing, queries
from voltline.sources.tables import read_table


def histograms():
    rng = np.random.default_rng(0)
    yield np.zeros(1024, int)
    for n in (3, 2000, 100_000):
        yield np.bincount(np.exp(rng.normal(6.3, 0.9, n)).astype(int) % 1023 + 1, minlength=1024)
    yield np.bincount(rng.integers(600, 1024, 5000), minlength=1024)
    yield np.bincount([700] * 10_001, minlength=1024)
    yield np.bincount([1] * 10_001 + [1023] * 5, minlength=1024)


@pytest.mark.parametrize("histogram", histograms(), ids=lambda h: f"{h.sum()}-rests")
def test_plan_places_every_id_once_and_leaves_one_gap(histogram):
    plan = packing.Plan(histogram)
    total = int(histogram @ np.arange(1024))
    assert plan.sequences == -(-total // 1024)
    placed, filled = defaultdict(list), np.zeros(plan.sequences, int)
    starts = np.zeros(plan.sequences, int)
    for rest, low, high, start, length, sequence, offset in plan.rows:
        placed[rest].append((low, high, start, length))
        filled[sequence : sequence + high - low] += length
        starts[sequence : sequence + high - low] += offset == 0
    assert (starts == 1).all() and (filled == 1024).sum() >= plan.sequences - 1
    places = packing.Places(plan.rows)
    for rest in np.flatnonzero(histogram).tolist():
        assert sum((high - low) * length for low, high, _, length in placed[rest]) == rest * histogram[rest]
        for number in {0, int(histogram[rest]) // 2, int(histogram[rest]) - 1}:
            pieces = list(places.of(rest, number))
            assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:i]) for i in range(len(pieces))]
            assert sum(p[1] for p in pieces) == rest


def test_least_squares_use_most_rests_whole():
    histogram = np.bincount(np.exp(np.random.default_rng(1).normal(6.3, 0.9, 100_000)).astype(int) % 1023 + 1, minlength=1024)
    sets = packing.combinations(np.flatnonzero(histogram), 1024)
    assert (sets.sum(1) == 1024).all() and len(np.unique(sets, axis=0)) == len(sets)
    counts = packing.repeats(sets, histogram)
    assert (counts >= 0).all()
    used = np.bincount(sets.ravel(), np.repeat(counts, 3), 1024)[1:]
    assert np.abs(histogram[1:] - used).sum() < 0.02 * histogram.sum()
    pieces = sum(high - low for _, low, high, *_ in packing.Plan(histogram).rows)
    assert pieces < 1.02 * histogram.sum()


def check(found, texts):
    """Pieces put together again give every document's ids, and sequences have no gaps."""
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = [(i, plain.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in texts]
    expected = sorted(((i, np.array(ids, "<u4").tobytes()) for i, ids in encoded), key=repr)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    rebuilt = []
    for i, rows in by_doc.items():
        rows.sort(key=lambda r: r["start"])
        assert [r["start"] for r in rows] == [sum(q["length"] for q in rows[:k]) for k in range(len(rows))]
        assert {r["doc_tokens"] for r in rows} == {sum(r["length"] for r in rows)}
        rebuilt.append((i, b"".join(bytes(r["ids"]) for r in rows)))
    assert sorted(rebuilt, key=repr) == expected
    sizes = []
    for rows in by_sequence.values():
        rows.sort()
        assert [o for o, _ in rows] == [sum(n for _, n in rows[:k]) for k in range(len(rows))]
        sizes.append(sum(n for _, n in rows))
    assert sorted(by_sequence) == list(range(len(sizes))) and sum(n != 1024 for n in sizes) <= 1


def test_documents_are_packed_whole(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").repartition(5).withColumn("ids", F.lit("clash"))
    found = packing.pack(docs, queries.tokenizer_file()).collect()
    check(found, [tuple(r) for r in docs.select("doc_id", "text").collect()])
    crcs = queries.packed_pieces(spark, odd_dir).select("doc_id", "start", "length", "ids_crc32", "doc_tokens").collect()
    size = {r["doc_id"]: r["doc_tokens"] for r in found}
    assert {r["doc_id"]: r["doc_tokens"] for r in crcs} == size
    whole = {(r["doc_id"], r["start"], r["length"]): zlib.crc32(bytes(r["ids"])) for r in found}
    shared = [r for r in crcs if tuple(r)[:3] in whole]
    assert len(shared) > len(size) / 2 and all(whole[tuple(r)[:3]] == r["ids_crc32"] for r in shared)


def test_nulls_very_long_texts_and_empty_tables(spark):
    texts = [(1, None), (2, ""), (None, "no id"), (4, "word " * 30_000), (5, "<|endoftext|>"), (6, " a" * 1023), (7, " a" * 1022)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    check(packing.pack(docs, queries.tokenizer_file()).collect(), texts)
    assert packing.pack(docs.where("false"), queries.tokenizer_file()).count() == 0

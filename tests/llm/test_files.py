"""Token files, web archives, URL verdicts, mixing and benchmark search on small invented rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltline.llm import archives, decontaminate, mixing, queries, token_files, urls
from voltline.session import run_dir


def test_token_round_trip(spark):
    texts = ["b  c", None, "", "the end.\nNew line, isn't it?", " lead", "é à\tb 12", "a <|endoftext|> x<|endoftext|>", "word " * 5000, "the end."]
    docs = spark.createDataFrame([(i * 7 % 9, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, part string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    folder = f"{run_dir(spark, 'test-tokens')}/ids"
    token_files.write(token_files.encode(docs, file, ["doc_id"]), folder)
    expected, start = {}, 0
    for i, t in sorted((i * 7 % 9, t or "") for i, t in enumerate(texts)):
        ids = plain.encode(t, add_special_tokens=False).ids + [0]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = token_files.checksums(token_files.read(spark, folder)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


def test_archive_round_trip_and_order(spark):
    big = "x é\r\n\r\n" * 300
    pages = [(i, f"http://{'ab'[i % 2]}.example.org/{i % 5}", [big, big + "1", "small", None, f"own {i}" * 200][i % 5]) for i in range(60)]
    pages += [(None, None, "no id"), (7, "no host\nhere", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(7)
    folder = run_dir(spark, "test-archives")
    manifest = archives.write(df, folder, F.lit("2026-01-02 03:04:05").cast("timestamp"))
    owner = {}
    for i, _, html in pages:
        if html and len(html.encode()) >= 1000:
            owner[html] = max(owner.get(html, 0), i)
    expected = []
    for i, _, html in pages:
        data, keeps = (html or "").encode(), owner.get(html, i) == i
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if keeps else "revisit", None if keeps else owner[html]))
    for fan_in in (2, 64):
        captures = archives.merge(manifest, folder, 3, fan_in)
        got = archives.read(captures, folder, payloads=True).collect()
        assert sorted(map(repr, (tuple(r)[:1] + tuple(r)[2:6] for r in got))) == sorted(map(repr, expected))
        assert all(r["payload"] is None or hashlib.sha1(r["payload"]).hexdigest() == r["payload_digest"] for r in got)
        keys = [(r["url_key"], r["captured_at"], r["page_id"] or -1) for r in captures.orderBy("range", "at").collect()]
        assert keys == sorted(keys) and len(keys) == len(pages)


def test_loser_tree():
    draw = random.Random(1)
    for n in (0, 1, 2, 3, 7):
        runs = [sorted((draw.randrange(50),) for _ in range(draw.randrange(30))) for _ in range(n)]
        assert list(archives.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_url_rules_and_model(spark):
    cases = {
        "http://EXAMPLE.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/12?x#y": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.org": ("x.org", "", None, None),
        "no host": ("", "", None, None),
        None: ("", "", None, None),
    }
    more = [f"http://good{i}.org/library/{i}" for i in range(60)] + [f"http://spam{i}.com/de/casino{i}" for i in range(60)]
    more += ["http://good.net/library/5", "http://spam.net/casino9"]
    rows = [(i, u) for i, u in enumerate([*cases, *more])]
    got = {r["url"]: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string")).join(spark.createDataFrame(rows, "page_id long, url string"), "page_id").collect()}
    assert len(got) == len(rows)
    for url, (host, path, rule, verdict) in cases.items():
        r = got[url]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert got["http://good.net/library/5"]["score"] > 0 > got["http://spam.net/casino9"]["score"]
    assert got["http://spam.net/casino9"]["verdict"] == "block"


def test_schedule_keeps_within_one_block():
    for weights in ({"a": 1}, {"a": 5, "b": 3, "c": 1}, {k: i**2 + 1 for i, k in enumerate("abcdefghij")}):
        parts = mixing.shares(weights, 100)
        cycle, seen = sum(parts.values()), dict.fromkeys(parts, 0)
        assert cycle == 100
        for source, turn, slot in mixing.schedule(parts):
            assert turn == seen[source]
            seen[source] += 1
            assert all(abs(seen[s] - (slot + 1) * n / cycle) < 1 for s, n in parts.items())


def test_mix_places_every_row_once(spark):
    rows = [(i, "x" * (i % 50), None if i % 40 == 0 else "hot" if i % 3 else f"s{i % 7}", "c") for i in range(3000)] + [(5, None, "hot", "c")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    placed = mixing.mix(docs, {"hot": 1, "s0": 2}, block_chars=500, cycle=50).collect()
    assert sorted(r["doc_id"] for r in placed) == sorted(r[0] for r in rows)
    slots = {}
    for r in placed:
        assert slots.setdefault(r["slot"], (r["source"], r["block"])) == (r["source"], r["block"])
    mixed = mixing.in_order(docs)
    assert mixed.columns == docs.columns and mixed.count() == len(rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_benchmark_items_with_edits(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9)))
    items = [(i, " ".join(word() for _ in range(25))) for i in range(20)] + [(90, "tiny q"), (91, None), (92, "...")]
    docs, expected = [(900, None), (901, ""), (902, "a tiny, Q here"), (903, "tiny quark")], {(902, 90)}
    for i, text in items[:20]:
        noise = [" ".join(word() for _ in range(60)) for _ in range(2)]
        changed = list(text)
        for _ in range(decontaminate.edits_allowed(len(text)) // 2):
            at = draw.randrange(len(changed))
            changed[at : at + 1] = draw.choice(["", "z", changed[at] + "y"])
        docs += [(i, f"{noise[0]} {text.upper()}! {noise[1]}"), (100 + i, f"{noise[1]}\n{''.join(changed)}\n"), (200 + i, " ".join(noise))]
        expected |= {(i, i), (100 + i, i)}
    df = spark.createDataFrame([(*d, "c") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(df, bench, ["doc_id"]).collect()} == expected
    left = decontaminate.without_items(df, bench)
    assert {r["doc_id"] for r in left.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert decontaminate.find_items(df, bench.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize("name", ["page_records", "token_checksums", "mixed_order", "url_verdicts"])
def test_every_row_has_a_result(spark, odd_dir, name):
    table = "pages" if name in ("page_records", "url_verdicts") else "documents"
    assert getattr(queries, name)(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()

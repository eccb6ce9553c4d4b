import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from voltline.llm import manifest, queries
from voltline.sources.tables import read_table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    """All levels of a tree, by the definition."""
    found = [nodes]
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        found.append(nodes)
    return found


def path(tree, i):
    """(siblings before, siblings after) on every level below the root."""
    steps = []
    for level in tree[:-1]:
        first = i - i % 3
        steps.append(("".join(level[first:i]), "".join(level[i + 1 : first + 3])))
        i //= 3
    return steps


def expected(docs):
    """doc_id -> all result columns, from plain trees held in memory."""
    def leaf(d, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (d["doc_id"], d["source"], d["lang"], d["n_chars"], text)))

    groups = defaultdict(list)
    for d in docs:
        groups[d["source"]].append(d)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in names:
        groups[s].sort(key=lambda d: d["doc_id"])
        trees[s] = levels([leaf(d, d["text"]) for d in groups[s]])
    top = levels([trees[s][-1][0] for s in names])
    root, out = top[-1][0], {}
    for k, s in enumerate(names):
        for i, d in enumerate(groups[s]):
            steps = path(trees[s], i) + path(top, k)
            text = d["text"]
            if text is not None and zlib.crc32(str(d["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf(d, text)
            for before, after in steps:
                folded = sha(before + folded + after)
            proof = sha("".join(a + b for a, b in steps))
            out[d["doc_id"]] = (trees[s][0][i], trees[s][-1][0], root, proof, folded, folded == root)
    return out


def test_position_of_every_node():
    for leaves in [1, 2, 3, 4, 8, 9, 10, 26, 27, 28, 80, 242, 243]:
        tree = levels([sha(str(i)) for i in range(leaves)])
        log = manifest.append_log(tree[0], manifest.height(leaves))
        assert len(log) == sum(map(len, tree))
        for level, nodes in enumerate(tree):
            assert [log[manifest.position(level, i, leaves)] for i in range(len(nodes))] == nodes


def test_document_proofs(spark, odd_dir):
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.document_proofs(spark, odd_dir).collect()}
    assert found == expected([r.asDict() for r in read_table(spark, odd_dir, "documents").collect()])
    assert 0 < sum(v[-1] for v in found.values()) < len(found)


def test_large_groups_span_tiers(spark):
    rows = spark.range(1500).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 700, "b").when(F.col("id") > 2, "é").alias("source"))
    rows = rows.withColumn("lang", F.lit(None).cast("string")).withColumn("n_chars", F.lit(None).cast("int")).withColumn("text", F.lit(""))
    digest = manifest.record_digest("doc_id", "source", "lang", "n_chars", "text")
    leaves = rows.select(F.col("source").alias("tree"), F.struct(digest.alias("digest"), "doc_id").alias("leaf"), "doc_id")
    proofs, root = manifest.manifest(leaves, ["doc_id"])
    found = {
        r["doc_id"]: tuple(r)[1:]
        for r in proofs.select("leaf.doc_id", "leaf.digest", "top", F.sha2(manifest.siblings(F.col("path")), 256), manifest.fold(F.col("leaf.digest"), F.col("path"))).collect()
    }
    assert found == {k: (v[0], v[1], v[3], root) for k, v in expected([r.asDict() for r in rows.collect()]).items()}


def test_empty_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, None), (None, None), ("a", 1), ("a", 1), ("a", None)], "tree string, doc_id long")
    leaves = rows.select("tree", F.struct(manifest.record_digest("doc_id").alias("digest")).alias("leaf"), "doc_id")
    proofs, root = manifest.manifest(leaves, ["doc_id"])
    folded = [r[0] for r in proofs.select(manifest.fold(F.col("leaf.digest"), F.col("path"))).collect()]
    assert folded == [root] * 5
    proofs, root = manifest.manifest(leaves.where("false"), ["doc_id"])
    assert root is None and proofs.count() == 0

"""The corpus operators over the tables of a data folder: each function takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm import archives, decontaminate, manifest, mixing, packing, quality, secrets, simhash, token_files, toxicity, urls, whitening
from voltline.session import run_dir
from voltline.sources.tables import read_table

#: When the pages of the table were fetched; the table itself does not say.
CRAWLED = "2026-03-01 00:00:00"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, merge the index and read every record back in the order of its archive."""
    pages, folder = read_table(spark, data_dir, "pages"), run_dir(spark, "archives")
    manifest = archives.write(pages, folder, F.lit(CRAWLED).cast("timestamp"))
    captures = archives.merge(manifest, folder, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.read(captures, folder).drop("url")


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and describe what the files hold."""
    folder = f"{run_dir(spark, 'tokens')}/ids"
    token_files.write(token_files.encode(read_table(spark, data_dir, "documents"), tokenizer_file(), ["doc_id"]), folder)
    return token_files.checksums(token_files.read(spark, folder))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = quality.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    return decontaminate.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot of every document in a mixture of all sources."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select("doc_id", "source", "block", "slot", F.col("place.start").alias("start"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.find(docs, secrets.learn(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined("patterns"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by CRC-32, is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.learn(docs.join(labels, "doc_id")), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return urls.judge(read_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, fitted to their entries in steps of 1/64."""
    rows = whitening.usable(read_table(spark, data_dir, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = rows.select("vec_id", steps.alias("steps"))
    fitted = whitening.fit(rows, "steps", 32)
    n, sums = F.lit(fitted.n).cast("long"), F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<long>")
    apart = F.zip_with("steps", sums, lambda x, s: n * x - s)
    # Null if the sum of squares is beyond a long.
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(e / fitted.total)) for e in fitted.eigenvalues]).cast("array<double>")
    found = rows.select("vec_id", deviation.alias("deviation"), fitted.column("steps").alias("whitened"))
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(whitening.identity_error(rows, "steps", fitted)).alias("identity_error"),
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document in a manifest by source, checked against texts of which half have lost their line feeds."""
    docs = read_table(spark, data_dir, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    digest = lambda text: manifest.record_digest("doc_id", "source", "lang", "n_chars", text)
    now = F.when(changed & F.contains("text", F.lit("\n")), digest(F.translate("text", "\n", "")))
    leaf = F.struct(digest("text").alias("digest"), "doc_id", now.alias("now"))
    found, root = manifest.manifest(docs.select(F.col("source").alias("tree"), leaf.alias("leaf"), "doc_id"), ["doc_id"])
    folded = manifest.fold(F.coalesce("leaf.now", "leaf.digest"), F.col("path"))
    found = found.select(
        "leaf.doc_id", F.col("leaf.digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(root).alias("root"),
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"), folded.alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Corpus jobs: each applies one operator to a whole stored table.

Jobs take (spark, tables_dir) and read ``<tables_dir>/documents.parquet`` or
``pages.parquet``.  Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names, or in ``tokenizer_dir``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm import (bpe, fingerprints, mixing, near_duplicates, periods, quality, ranked_search, repeats,
                           sharding, token_counts, token_files, toxicity, url_rules)
from mailframe.session import work_dir
from mailframe.sources.tables import table_path

URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
SHARDS = 24
CONTEXT_TOKENS = 2048


def tokenizer_json(name: str, tokenizer_dir: str | None = None) -> str:
    """A tokenizer file's text; tasks get it from here, not from their own disks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents.  Python workers then look for this package where it was found here."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(table_path(tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_json("byte_bpe_50k.json", tokenizer_dir)
    decoded = bpe.round_trip(documents(spark, tables_dir), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.components(documents(spark, tables_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.compare(documents(spark, tables_dir))


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids as ORC, read them back, and describe what the files hold."""
    path = work_dir(spark, "token_ids")
    token_files.write(documents(spark, tables_dir), path, tokenizer_json("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return token_files.checksums(token_files.read(spark, path))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return (repeats.without_repeats(docs, ["doc_id"]).select(
        "row.doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal size."""
    return sharding.assign(documents(spark, tables_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    measured = quality.measure(documents(spark, tables_dir))
    return quality.judge(measured, quality.learn(measured)).select(
        "doc_id", "c.*", quality.base_failed(F.col("c")).alias("base_failed"), "kept", "distance2")


def token_budget(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether it exceeds a context of 2,048."""
    counts = token_counts.count_tokens(documents(spark, tables_dir), tokenizer_json("word_bpe_49k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule decides on every page's URL, and how."""
    return url_rules.judge(spark.read.parquet(table_path(tables_dir, "pages")), URL_RULES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix with fixed weights of sources."""
    mixed = mixing.mix(documents(spark, tables_dir), SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repetition_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs of words every document has, its longest one, and digests of all runs and of what is left."""
    found = periods.collapse(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("l"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("l.before")).alias("start"), F.col("l.length").alias("length"), (-F.col("l.short")).alias("period"),
        F.expr("(1000 * l.length) div (-l.short)").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic.  One in five is held out: its label is not learned from."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where("toxic is not null").where(~held_out).select("doc_id", "toxic")
    share = toxicity.SAMPLE / max(labels.count(), 1)
    some = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)) if share < 1 else labels
    lexicon = toxicity.learn(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"))
    return toxicity.score(docs, lexicon).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with every benchmark item."""
    return ranked_search.rank(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")), k=10)

"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, tables_dir) and works on all that the one
before it kept.  ``run`` writes each stage's result to the shared checkpoint
folder, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm import bpe, jobs, mixing, near_duplicates, quality, repeats
from mailframe.llm.shared import saved


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: texts with 80 % of their shingles in common."""
    return near_duplicates.keep_first(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occurred before out of the texts; documents without any text left go."""
    left = repeats.without_repeats(docs, [c for c in docs.columns if c != "text"], as_text=True)
    text = left.where((F.col("kept") != "") | (F.size("spans") == 0))
    made = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return text.select(*[made.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixing.repeat(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of every text."""
    return bpe.encode(docs, jobs.tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "pipeline/" + name.replace(" ", "_"))
    return docs

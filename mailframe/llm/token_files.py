"""Token ids on disk: ORC files in document order, read back stripe by stripe.

Documents are dealt to files by ranges of their id and sorted inside a file.
ORC writes the ids with its integer run-length encoding, keeps row indexes
with the least and greatest id of every few thousand documents, and Bloom
filters on the document id, so a lookup skips stripes by metadata alone while
a full read takes all stripes in parallel.

A row is (part, doc_id, place, n_tokens, ids); ``place`` counts the ids of the
part's documents before it.  NULL texts count as empty: they hold the end id
alone.  Documents with equal ids follow one another in the order of a hash of
their texts; NULL ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailframe.llm.bpe import id_lists
from mailframe.llm.shared import cut, pieces_of
from mailframe.llm.vocabulary import kept_table, library_table

MOST_PARTS_SENT = 1_000_000  # two numbers each

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "2000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text, add ``end_id`` to each, and write the ids in ascending order of doc_id."""
    ordered = (docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, place = kept_table("ids", tokenizer_json, library_table), TaskContext.get().partitionId(), 0
        for batch in pieces_of(batches, "text"):
            values, counts = table.look_up(batch.column("text").fill_null(""))
            values, counts = np.insert(values, np.cumsum(counts), end_id), counts + 1
            places = place + np.cumsum(counts) - counts
            place += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), part, np.int32)), batch.column("doc_id"), pa.array(places),
                 pa.array(counts), id_lists(values, counts)], ["part", "doc_id", "place", "n_tokens", "ids"])

    (ordered.mapInArrow(run, "part int, doc_id long, place long, n_tokens long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ``start`` counts the ids of all documents before."""
    rows = spark.read.schema("part int, doc_id long, place long, n_tokens long, ids array<int>").orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut(rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
                .select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base")))
    if parts.count() <= MOST_PARTS_SENT:  # else Spark sorts both sides by part
        parts = F.broadcast(parts)
    return rows.join(parts, "part").select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """The rows of ``read`` with the CRC-32 of their ids as little-endian 32-bit integers instead of the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            data = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

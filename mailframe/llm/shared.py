"""Small helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.session import ensure_checkpoint_dir, work_dir

WHITE = r"[\x20\x09-\x0D]+"


def cut(df: DataFrame) -> DataFrame:
    """Write a narrow table to the shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of anything but blanks, tabs and line breaks; NULL has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda w: w != "")


def slots(df: DataFrame, group: list[str], order: list[str], name: str, rows_per_task: int = 100_000) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without gaps, whatever a group's size.

    Rows are dealt to buckets by a hash of ``order``; a bucket starts where
    those before it end, so that no task has to sort a whole group.
    """
    buckets = max(1, -(-df.count() // rows_per_task))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .select(*group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    keys = [*group, "_bucket"]
    starts = starts.select(*[F.col(k).alias(f"_of{i}") for i, k in enumerate(keys)], "_start")
    met = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of{i}")) for i, k in enumerate(keys)])
    return (dealt.withColumn("_row", F.row_number().over(within)).join(starts, met)
            .select(*df.columns, (F.col("_start") + F.col("_row") - 1).cast("long").alias(name)))


def pieces_of(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``, and one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        first = total = 0
        for row, size in enumerate(sizes):
            if total and total + size > limit:
                yield batch.slice(first, row - first)
                first, total = row, 0
            total += size
        if first < len(sizes):
            yield batch.slice(first)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps read to a new folder in the shared checkpoint folder, as Parquet."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

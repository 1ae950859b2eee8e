"""Structured Streaming over raw mail as it lands.

The source is a landing folder of raw-export files (``src_seq``, ``file``,
``message``, ``loaded_at``), read in arrival order.  Every stream keeps its
progress in a checkpoint folder and writes through ``foreachBatch``: each
micro-batch goes into a folder of its own and is then committed in a small
log, and a replayed batch that is already committed is skipped, so a stop
and restart never duplicates or loses output.

* :func:`start_first_arrivals` keeps, per message key, when it came first
  and how often in Spark's checkpointed state store (a streaming
  aggregation in update mode).  A message is written once, with the
  micro-batch that brings it; copies that come later only add a row of
  key and count to a log beside it.  The per-day and per-sender views are
  plain aggregates of the messages, so late days stay updatable.
* :func:`start_late_alerts` is stateless: records far behind their send
  time are appended once.
* :func:`start_ingest` merges each micro-batch into the warehouse snapshots
  with the batch merge, in arrival order; a batch already committed is
  skipped on replay.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailframe.operators import intake
from mailframe.operators import messages as Mo
from mailframe.operators.ids import dense_ids
from mailframe.plans import load
from mailframe.sources import warehouse as W
from mailframe.sources.tables import RAW_MAIL


def raw_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Raw mail as it lands; with ``None``, all files that have landed make up one micro-batch."""
    reader = spark.readStream.schema(RAW_MAIL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _committed(spark: SparkSession, out: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out}/_commits")
    except AnalysisException:
        return None


def _batch_writer(out: str, parts: tuple[str, ...] = ()):
    """Write each micro-batch once: data into a folder of its own, then a commit row.

    A replayed batch that is already committed is skipped; a batch whose
    write was cut short left no commit, so its folder is never read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _committed(spark, out)
        if done is not None and done.filter(F.col("batch") == batch_id).limit(1).count() > 0:
            return
        run = uuid.uuid4().hex
        batch.write.partitionBy(*parts).parquet(f"{out}/data/batch={batch_id}/run={run}")
        spark.createDataFrame([(batch_id, run)], "batch long, run string").coalesce(1) \
            .write.mode("append").parquet(f"{out}/_commits")
    return write


def read_committed(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """The rows of committed micro-batches, with their ``batch`` number."""
    reader = spark.read.schema(f"{schema}, batch long, run string") if schema else spark.read
    data = reader.parquet(f"{out}/data")
    commits = spark.read.parquet(f"{out}/_commits")
    return data.join(commits, ["batch", "run"], "left_semi").drop("run")


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- first arrivals

def keyed_arrivals(stream: DataFrame) -> DataFrame:
    """Per record with a message: its key, arrival order, send time and sender."""
    parsed = Mo.with_from_entry(Mo.with_sent(Mo.with_body(Mo.with_headers(stream))))
    return parsed.select(Mo.message_key_column().alias("message_key"), "src_seq", "loaded_at",
                         "sent_utc", "from_email")


ARRIVALS = ("message_key string, src_seq long, loaded_at timestamp, sent_utc timestamp, from_email string, "
            "copies long, log string")


def start_first_arrivals(stream: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write each message once, when its key first comes, and the number of copies whenever that grows.

    All rows of a micro-batch see the same current time, also when it is replayed, so a key is
    new in a batch if the first and the last such time in its state are the same.
    """
    arrivals = keyed_arrivals(stream).withColumn("batch_time", F.current_timestamp())
    state = arrivals.groupBy("message_key").agg(
        F.min(F.struct("loaded_at", "src_seq", "sent_utc", "from_email")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("batch_time").alias("came"), F.max("batch_time").alias("seen"))
    new = F.col("came") == F.col("seen")
    rows = state.select(
        "message_key", *[F.when(new, F.col(f"first.{c}")).alias(c)
                         for c in ("src_seq", "loaded_at", "sent_utc", "from_email")],
        "copies", F.when(new, "messages").otherwise("copies").alias("log"))
    return _start(rows, _batch_writer(out, ("log",)), checkpoint, available_now, mode="update")


def new_messages(spark: SparkSession, out: str) -> DataFrame:
    """The sink of messages: one row for each message key, from its first arrival."""
    return read_committed(spark, out, ARRIVALS).filter(F.col("log") == "messages").drop("log", "batch")


def first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """The messages, each with the number of its copies up to now."""
    later = (read_committed(spark, out, ARRIVALS).filter(F.col("log") == "copies")
             .groupBy("message_key").agg(F.max("copies").alias("later")))
    return (new_messages(spark, out).join(later, "message_key", "left")
            .withColumn("copies", F.coalesce("later", "copies")).drop("later"))


def dedup_view(first: DataFrame) -> DataFrame:
    return first.select("message_key", "src_seq", "loaded_at", "copies")


def daily_volume_view(first: DataFrame) -> DataFrame:
    return (first.filter(F.col("sent_utc").isNotNull())
            .groupBy(F.to_date("sent_utc").alias("day")).agg(F.count(F.lit(1)).alias("n")))


def sender_counts_view(first: DataFrame) -> DataFrame:
    return (first.filter(F.col("from_email").isNotNull()).groupBy("from_email")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("loaded_at").alias("last_loaded_at")))


# ---------------------------------------------------------------- late alerts

def start_late_alerts(stream: DataFrame, out: str, checkpoint: str, lag_days: int = 7,
                      available_now: bool = True) -> StreamingQuery:
    alerts = intake.late_arrivals(stream, lag_days)
    return _start(alerts, _batch_writer(out), checkpoint, available_now)


def late_alerts(spark: SparkSession, out: str) -> DataFrame:
    return read_committed(spark, out).select("src_seq", "sent_utc", "loaded_at", "lag_seconds")


# ---------------------------------------------------------------- warehouse ingest

def in_arrival_order(batch: DataFrame) -> DataFrame:
    """Renumber ``src_seq`` by arrival (loaded_at, then src_seq) within a micro-batch.

    Only these two columns are sorted; the messages join their numbers.  Records that agree in both
    get the same number, and a missing value comes first.
    """
    keyed = batch.withColumns({"_arrival": F.coalesce(F.unix_micros("loaded_at"), F.lit(-1)),
                               "_seq": F.coalesce("src_seq", F.lit(-1))})
    places = dense_ids(keyed.select("_arrival", "_seq").distinct(), ["_arrival", "_seq"], "_order",
                       bucket_width=3_600_000_000)  # an hour
    return (keyed.join(places, ["_arrival", "_seq"]).drop("src_seq", "_arrival", "_seq")
            .withColumnRenamed("_order", "src_seq"))


def start_ingest(stream: DataFrame, root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"stream-{batch_id}"
        if W.is_committed(spark, root, name):
            return
        load.merge_batch(spark, root, in_arrival_order(batch), name)
    return _start(stream, merge, checkpoint, available_now)


def warehouse_counts(spark: SparkSession, root: str) -> DataFrame:
    tables = W.open_snapshot(spark, root)
    rows = [(name, tables[name].count() if tables else 0)
            for name in ("emails", "persons", "domains", "email_recipients")]
    return spark.createDataFrame(rows, "table string, rows bigint")

"""Conversations in stored mail: summaries of threads, replies without reply headers, and exports of whole threads."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailframe.functions import names as N
from mailframe.operators import graph
from mailframe.operators.reports import subject_topic, term_matches

DAY = 86_400


def thread_summary(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """Messages, participants and time span of every reply thread; a person counts once, in whatever role."""
    threads = graph.reply_threads(emails)
    spans = (threads.groupBy("thread_id", "email_id").agg(F.count(F.lit(1)).alias("n"))
             .join(emails.groupBy("email_id").agg(F.min("sent_utc").alias("first"), F.max("sent_utc").alias("last")), "email_id")
             .groupBy("thread_id").agg(F.sum("n").alias("messages"), F.min("first").alias("first_sent"), F.max("last").alias("last_sent")))
    people = (emails.select("email_id", F.col("from_person_id").alias("person_id")).unionByName(recipients.select("email_id", "person_id"))
              .where("person_id is not null").join(threads.select("email_id", "thread_id").distinct(), "email_id")
              .groupBy("thread_id").agg(F.count_distinct("person_id").alias("participants")))
    return spans.join(people, "thread_id", "left").select(
        "thread_id", "messages", F.coalesce("participants", F.lit(0)).alias("participants"), "first_sent", "last_sent")


def inferred_replies(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """(email_id, parent_email_id) of replies without reply headers.

    The parent is the last earlier message of the same topic that the reply's
    sender received.  Days are searched on their own, and each starts from the
    last message of the days before, so a busy topic is no single task's work.
    """
    def blank(name: str):
        return N.utrim(F.coalesce(F.col(name), F.lit(""))) == ""
    known = emails.select("email_id", subject_topic(F.col("subject")).alias("topic"), F.unix_micros("sent_utc").alias("at"), "from_person_id",
                          (F.lower("subject").startswith("re:") & blank("in_reply_to") & blank("msg_references")).alias("bare"))
    bare = known.where("bare")
    usable = F.coalesce((F.col("topic") != "") & F.col("at").isNotNull(), F.lit(False))
    can_match = usable & F.col("from_person_id").isNotNull()
    day = F.floor(F.col("at") / (DAY * 1_000_000)).alias("day")
    asked = bare.where(can_match).select("topic", F.col("from_person_id").alias("person_id"), day, "at", F.col("email_id").alias("reply"))
    received = (known.where(usable).select("email_id", "topic", "at")
                .join(recipients.where("person_id is not null").select("email_id", "person_id"), "email_id")
                .select("topic", "person_id", day, "at", F.struct("at", (-F.col("email_id")).alias("minus_id")).alias("sent")))
    key = ["topic", "person_id", "day"]
    before = Window.partitionBy("topic", "person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = (received.groupBy(*key).agg(F.max("sent").alias("sent")).unionByName(asked.select(*key).distinct(), allowMissingColumns=True)
            .groupBy(*key).agg(F.max("sent").alias("sent")).select(*key, F.max("sent").over(before).alias("carried")))
    same_day = Window.partitionBy(*key).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (received.unionByName(asked, allowMissingColumns=True).withColumn("near", F.max("sent").over(same_day))
             .where("reply is not null").join(last, key)
             .select(F.col("reply").alias("email_id"), (-F.coalesce("near", "carried")["minus_id"]).alias("parent_email_id")))
    rest = bare.where(~can_match).select("email_id", F.lit(None).cast("long").alias("parent_email_id"))
    return found.unionByName(rest)


def _numbered(df: DataFrame, order: list, name: str, path: str) -> DataFrame:
    """Number rows 1, 2, 3, ... in an order: ranges of it are sorted apart, and each starts where those before it end."""
    (df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    ranges = rows.groupBy("_range").agg((F.max("_at") - F.min("_at") + 1).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    at = F.col("_at") - F.shiftleft("_range", 33)
    return rows.join(starts, "_range").select((F.col("_start") + at + 1).alias(name), *df.columns)


def export_conversations(spark: SparkSession, tables: dict[str, DataFrame], terms: list[str], path: str) -> DataFrame:
    """Write every thread with a message that contains one of ``terms`` to ``path``/messages, in reading order.

    Returns (export_no, email_id, thread_id, sent_utc, is_hit) of the written messages; undated ones open their thread.
    """
    emails, recipients, persons = tables["emails"], tables["email_recipients"], tables["persons"]
    hit = reduce(or_, [term_matches(F.col("subject"), F.col("body"), t) for t in sorted(set(terms))], F.lit(False))
    marked = emails.select("email_id", "sent_utc", hit.alias("is_hit"))
    rows = marked.join(graph.reply_threads(emails).select("email_id", "thread_id").distinct(), "email_id")
    # Written once: whether a text is a hit decides about other messages, too
    rows.write.parquet(f"{path}/work/hits")
    rows = spark.read.parquet(f"{path}/work/hits")
    chosen = rows.join(rows.where("is_hit").select("thread_id").distinct(), "thread_id", "left_semi")
    order = [F.col("thread_id"), F.col("sent_utc").asc_nulls_first(), F.col("email_id")]
    numbered = _numbered(chosen.select("email_id", "thread_id", "sent_utc", "is_hit"), order, "export_no", f"{path}/work/order")

    address = persons.groupBy("person_id").agg(F.min("email").alias("address"))
    to = (recipients.join(numbered.select("email_id"), "email_id", "left_semi").join(address, "person_id")
          .groupBy("email_id").agg(F.array_sort(F.collect_set("address")).alias("recipients")))
    texts = emails.select("email_id", "from_person_id", "subject", "body").join(
        address.select(F.col("person_id").alias("from_person_id"), F.col("address").alias("sender")), "from_person_id", "left").drop("from_person_id")
    (numbered.join(texts, "email_id").join(to, "email_id", "left")
     .select("export_no", "thread_id", "email_id", "sent_utc", "is_hit", "sender", F.coalesce("recipients", F.array().cast("array<string>")).alias("recipients"), "subject", "body")
     .repartitionByRange("export_no").sortWithinPartitions("export_no").write.parquet(f"{path}/messages"))
    return spark.read.parquet(f"{path}/messages").select("export_no", "email_id", "thread_id", "sent_utc", "is_hit")

"""Full-text search over stored messages with a written inverted index.

``write_index`` reads the messages once and leaves three tables:

* ``postings`` (bucket, word, email_id, times, words): one row per message and
  distinct word, with the message's length.  Folders by a hash of the word and
  files sorted by word let a query open only what it asks for; a frequent word
  is spread over several files.
* ``messages`` (email_id, subject) for showing hits.
* ``totals``: number of messages and of all their words.

``search`` reads these tables alone and ranks by BM25 with k1 = 1.2, b = 0.75.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"
BUCKETS = 64
TOTALS = "messages long, words long"
POSTINGS = "word string, email_id long, times int, words int, bucket int"


def text_words(*texts: Column) -> Column:
    """Lower-case runs of letters and digits of all texts together; NULL has none."""
    return F.transform(F.regexp_extract_all(F.concat_ws("\n", *texts), F.lit(WORD), 0), F.lower)


def word_counts(words: Column) -> Column:
    """(word, times) of an array's distinct words, counted inside the row."""
    def counted(w: Column) -> Column:
        new = F.filter(F.sequence(F.lit(1), F.size(w)), lambda i: (i == 1) | (w[i - 1] != F.get(w, i - 2)))
        starts = F.transform(F.array(new), lambda s: F.transform(s, lambda i, k: F.struct(
            w[i - 1].alias("word"), (F.coalesce(F.get(s, k + 1), F.size(w) + 1) - i).alias("times"))))
        return F.when(F.size(w) > 0, starts[0])
    return F.transform(F.array(F.array_sort(words)), counted)[0]


def write_index(emails: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Index every word of subject and body of every message under ``path``, a new folder."""
    found = emails.select("email_id", text_words(F.col("subject"), F.col("body")).alias("w"))
    rows = found.select("email_id", F.size("w").alias("words"), F.explode(word_counts(F.col("w"))).alias("p")).select(
        "p.word", "email_id", "p.times", "words", F.pmod(F.xxhash64("p.word"), F.lit(buckets)).cast("int").alias("bucket"))
    (rows.repartitionByRange("bucket", "word", "email_id").sortWithinPartitions("bucket", "word", "email_id")
     .write.partitionBy("bucket").parquet(f"{path}/postings"))
    emails.select("email_id", "subject").write.parquet(f"{path}/messages")
    words = emails.sparkSession.read.schema(POSTINGS).parquet(f"{path}/postings").agg(F.coalesce(F.sum("times"), F.lit(0)).alias("words"))
    emails.agg(F.count(F.lit(1)).alias("messages")).select("messages", words.scalar().alias("words")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, query: str, k: int = 50, buckets: int = BUCKETS) -> DataFrame:
    """(email_id, subject, score): the ``k`` most relevant messages; ties go to the smaller id."""
    asked = (spark.range(1).select(F.explode(F.array_distinct(text_words(F.lit(query)))).alias("word"))
             .select("word", F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int").alias("bucket")).collect())
    postings = spark.read.schema(POSTINGS).parquet(f"{path}/postings").where(
        F.col("bucket").isin([r.bucket for r in asked]) & F.col("word").isin([r.word for r in asked]))
    totals = spark.read.schema(TOTALS).parquet(f"{path}/totals").first()
    rare = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        "word", F.log(1 + (totals.messages - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))  # a row per word asked for
    average = totals.words / max(totals.messages, 1) or 1.0
    part = F.col("weight") * 2.2 * F.col("times") / (F.col("times") + 1.2 * (0.25 + 0.75 * F.col("words") / average))
    # Added up in the order of the words, so that equal messages have equal scores
    parts = F.array_sort(F.collect_list(F.struct("word", part.alias("part"))))
    best = (postings.join(F.broadcast(rare), "word").groupBy("email_id").agg(parts.alias("parts"))
            .select("email_id", F.aggregate("parts", F.lit(0.0), lambda total, x: total + x["part"]).alias("score"))
            .orderBy(F.desc("score"), "email_id").limit(k))
    subjects = spark.read.schema("email_id long, subject string").parquet(f"{path}/messages")
    return subjects.join(F.broadcast(best), "email_id").select("email_id", "subject", "score").orderBy(F.desc("score"), "email_id")

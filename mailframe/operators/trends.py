"""What the archive is about: words that rise from month to month, and topics found in the messages' own text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions.quoting import authored_text
from mailframe.operators.search import text_words
from mailframe.session import written


def monthly_rising_terms(emails: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each month whose share of messages rose most against all earlier months.

    The score is the log-likelihood ratio of a word's share having changed.
    Words are counted inside each message, then added up map-side, so only one
    row per task, month and word is shuffled.
    """
    month = (F.year("sent_utc") * 12 + F.month("sent_utc") - 1).alias("m")
    dated = emails.where("sent_utc is not null").select(month, F.array_distinct(text_words(F.col("subject"), F.col("body"))).alias("words"))
    earlier = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, -1)  # one row per month of the archive
    sizes = (emails.where("sent_utc is not null").groupBy(month).agg(F.count(F.lit(1)).alias("now"))
             .withColumn("past", F.sum("now").over(earlier)))
    of_word = Window.partitionBy("word").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    counts = (dated.select("m", F.explode("words").alias("word")).groupBy("m", "word").agg(F.count(F.lit(1)).alias("docs"))
              .withColumn("earlier_docs", F.coalesce(F.sum("docs").over(of_word), F.lit(0))))
    rows = counts.join(sizes, "m").where(F.col("docs") * F.col("past") > F.col("earlier_docs") * F.col("now"))
    rate = (F.col("docs") + F.col("earlier_docs")) / (F.col("now") + F.col("past"))
    past = F.when(F.col("earlier_docs") > 0, F.col("earlier_docs") * F.log(F.col("earlier_docs") / (F.col("past") * rate))).otherwise(0.0)
    scored = rows.withColumn("score", 2 * (F.col("docs") * F.log(F.col("docs") / (F.col("now") * rate)) + past))
    best = Window.partitionBy("m").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"), "word", "docs", "earlier_docs", "score")


# ---------------------------------------------------------------- topics

VOCABULARY = 10_000  # most frequent words that topics are made of; the driver holds one weight per topic and word
LEAST_MESSAGES = 3
MOST_SHARE = 0.3  # a word in more of the messages than this tells no topics apart


@dataclass
class Topics:
    model: LDAModel | None  # None if no word is common enough
    words: DataFrame  # topic, words
    messages: DataFrame  # email_id, topic, share, words


def message_topics(emails: DataFrame, k: int = 12, passes: int = 20, seed: int = 7, shown: int = 8) -> Topics:
    """Topics of the archive by latent Dirichlet allocation, and the main topic of each message.

    Only what authors wrote counts, not what they quote.  Words of one or two
    letters, numbers and English stop words are left out.  Messages without
    any word of the vocabulary have NULL as topic.
    """
    own = F.concat_ws("\n", "subject", authored_text(F.col("body"))["authored"])
    words = emails.select("email_id", F.filter(text_words(own), lambda w: w.rlike(r"^\p{L}{3,}$")).alias("all_words"))
    words = written(StopWordsRemover(inputCol="all_words", outputCol="words").transform(words).drop("all_words"), "topic_words")
    most = MOST_SHARE * words.count()
    common = (words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .where((F.col("n") >= LEAST_MESSAGES) & (F.col("n") <= F.greatest(F.lit(most), F.lit(LEAST_MESSAGES))))
              .orderBy(F.desc("n"), "word").limit(VOCABULARY))
    vocabulary = [r.word for r in common.collect()]
    if not vocabulary:
        nothing = words.select("email_id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("share"),
                               F.lit(None).cast("array<string>").alias("words"))
        return Topics(None, nothing.select("topic", "words").limit(0), nothing)
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features")
    rows = written(counter.transform(words).select("email_id", "features"), "topic_features")
    # each pass samples rows by their place, which must not hang on the order in which files are listed
    placed = rows.repartition("email_id").sortWithinPartitions("email_id")
    model = LDA(k=k, maxIter=passes, seed=seed, optimizer="online", subsamplingRate=min(1.0, 4 / passes), learningOffset=16.0).fit(placed)
    names = F.array(*[F.lit(w) for w in vocabulary])
    named = model.describeTopics(shown).select("topic", F.transform("termIndices", lambda i: F.get(names, i)).alias("words"))
    shares = model.transform(rows).select("email_id", vector_to_array("topicDistribution").alias("shares"))
    top = F.array_max("shares")
    about = F.when(top > 0, F.array_position("shares", top).cast("int") - 1)
    messages = shares.select("email_id", about.alias("topic"), F.when(top > 0, top).alias("share")).join(F.broadcast(named), "topic", "left")
    return Topics(model, named, messages.select("email_id", "topic", "share", "words"))

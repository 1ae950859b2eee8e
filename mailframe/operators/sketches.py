"""Approximate summaries of stored mail.

Cardinalities use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx``; both merge
partial states map-side, so their shuffles carry one small sketch per
group and mapper whatever the data size.  Heavy hitters are counted
exactly with a partial-aggregated count, which is as cheap as a sketch
when the key is the sender and is exact on a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the cardinality sketches: 1%, well inside
# a 10% bound.
HLL_RSD = 0.01


def approx_distinct_correspondents(emails: DataFrame, recipients: DataFrame,
                                   rsd: float = HLL_RSD) -> DataFrame:
    sent = emails.filter(F.col("from_person_id").isNotNull()).select("email_id", "from_person_id")
    pairs = sent.join(recipients.select("email_id", "person_id"), "email_id", "left")
    return pairs.groupBy("from_person_id").agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("estimate"))


def approx_daily_distinct_senders(emails: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    dated = emails.filter(F.col("sent_utc").isNotNull())
    return dated.groupBy(F.to_date("sent_utc").alias("day")).agg(
        F.approx_count_distinct("from_person_id", rsd).cast("double").alias("estimate"))


QUANTILES = [0.5, 0.9, 0.99]


def approx_body_length_quantiles(emails: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of body length; rank error about 1/accuracy."""
    lengths = emails.filter(F.col("body").isNotNull()).select(F.length("body").alias("len"))
    qs = lengths.agg(F.percentile_approx("len", QUANTILES, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("l"))
    return qs.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.l").cast("long").alias("length_estimate"))


def heavy_hitter_senders(emails: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders holding at least ``share`` of all messages that have a sender.

    The total is a scalar subquery; per-sender counts are combined on every
    mapper before the shuffle, so a sender with a third of all rows costs
    one partial row per mapper.
    """
    sent = emails.filter(F.col("from_person_id").isNotNull())
    total = sent.select(F.count(F.lit(1))).scalar()
    counts = sent.groupBy("from_person_id").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.filter(F.col("estimate") >= F.lit(share) * total)

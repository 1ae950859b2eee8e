"""Comparison of a mail export with a stored warehouse, message by message.

Both sides are first reduced to one narrow row per message key, with a digest
in place of the body; only these rows meet in the full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.operators import messages as Mo


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _first_of_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    kept = F.min_by(F.struct(order, "subject", "sent_utc", "body"), F.col(order)).alias("m")
    return rows.groupBy(F.col(key).alias("message_key")).agg(kept)


def reconcile(export: DataFrame, emails: DataFrame) -> DataFrame:
    """One row per message key of either side, telling what differs.

    Of an export's records with one key the first counts, of stored messages
    with one id that with the smallest email_id.  Missing text equals ''.
    """
    parsed = Mo.parsed_messages(export).select("message_key", "src_seq", _digest(F.col("subject")).alias("subject"),
                                               "sent_utc", _digest(F.col("body")).alias("body"))
    stored = emails.select("message_id", "email_id", _digest(F.col("subject")).alias("subject"),
                           "sent_utc", _digest(F.col("body")).alias("body"))
    sides = _first_of_key(parsed, "message_key", "src_seq").withColumnRenamed("m", "x").join(
        _first_of_key(stored, "message_id", "email_id").withColumnRenamed("m", "w"), "message_key", "full_outer")
    both = F.col("x").isNotNull() & F.col("w").isNotNull()
    differs = {c: ~F.col(f"x.{c}").eqNullSafe(F.col(f"w.{c}")) for c in ("subject", "sent_utc", "body")}
    status = (F.when(F.col("w").isNull(), "missing").when(F.col("x").isNull(), "extra")
              .when(differs["subject"] | differs["sent_utc"] | differs["body"], "changed").otherwise("equal"))
    return sides.select("message_key", F.col("x.src_seq").alias("src_seq"), F.col("w.email_id").alias("email_id"), status.alias("status"),
                        F.when(both, differs["subject"]).alias("subject_differs"), F.when(both, differs["sent_utc"]).alias("sent_differs"),
                        F.when(both, differs["body"]).alias("body_differs"))

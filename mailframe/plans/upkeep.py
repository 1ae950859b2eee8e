"""Whole-warehouse changes, each written as a new copy: repair of broken rules, and erasure of a person.

The tables given are only read.  Message bodies cross the network once at
most: decisions are made on narrow key tables and joined back by email_id.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.functions.names import clean_email
from mailframe.operators.model import best_name_struct
from mailframe.operators.quality import RECIPIENT_TYPES
from mailframe.sources import warehouse as W


def _kept_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """(id, kept): for every row the smallest id among rows of equal ``key``; rows without one stand alone."""
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(id_col).alias("kept"))
    return df.select(id_col, key).join(firsts, key, "left").select(F.col(id_col).alias("id"), F.coalesce("kept", id_col).alias("kept"))


def _followed(df: DataFrame, ref: str, kept: DataFrame) -> DataFrame:
    """``ref`` led to the row that was kept; NULL where it names no row.  ``<ref>_lost`` tells that it did."""
    to = kept.select(F.col("id").alias(ref), F.col("kept").alias("_to"))
    joined = df.join(to, ref, "left")
    return joined.select(*[c for c in df.columns if c != ref], F.col("_to").alias(ref),
                         (F.col(ref).isNotNull() & F.col("_to").isNull()).alias(f"{ref}_lost"))


def repair(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write copies that keep all key, uniqueness, type and reference rules under ``path``/tables; one row of counts per table.

    Persons with one address, domains with one name and messages with one id
    become the row with the smallest id, and all references follow.
    References to rows that don't exist become NULL; recipient rows that can't
    be mended go to ``path``/quarantine with a reason.
    """
    emails, persons, domains, recipients = (tables[t] for t in ("emails", "persons", "domains", "email_recipients"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/work/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/work/{name}")

    person_ids = stored(_kept_ids(persons, "email", "person_id"), "person_ids")
    domain_ids = stored(_kept_ids(domains, "domain", "domain_id"), "domain_ids")
    email_ids = stored(_kept_ids(emails, "message_id", "email_id"), "email_ids")

    best = F.min(best_name_struct(F.col("display_name"), F.col("person_id"), F.lit(0), F.lit(0)))
    names = (persons.join(person_ids, F.col("id") == F.col("person_id")).groupBy("kept").agg(best.alias("b"), F.count(F.lit(1)).alias("n"))
             .where("n > 1 and b.no_name = 0").select(F.col("kept").alias("person_id"), F.col("b.name").alias("best_name")))
    new_persons = (persons.join(person_ids.where("id = kept").select(F.col("id").alias("person_id")), "person_id", "left_semi")
                   .join(names, "person_id", "left").withColumn("display_name", F.coalesce("best_name", "display_name")))
    new_domains = domains.join(domain_ids.where("id = kept").select(F.col("id").alias("domain_id")), "domain_id", "left_semi")

    senders = _followed(_followed(emails.select("email_id", "from_person_id", "from_domain_id"), "from_person_id", person_ids), "from_domain_id", domain_ids)
    senders = stored(senders.join(email_ids.withColumnRenamed("id", "email_id"), "email_id"), "senders")
    new_emails = emails.drop("from_person_id", "from_domain_id").join(
        senders.where("email_id = kept").select("email_id", "from_person_id", "from_domain_id"), "email_id")

    entries = recipients.withColumn("recipient_type", F.lower("recipient_type"))
    for ref, ids in (("domain_id", domain_ids), ("email_id", email_ids), ("person_id", person_ids)):
        entries = _followed(entries, ref, ids)
    reason = (F.when(~F.coalesce(F.col("recipient_type").isin(*RECIPIENT_TYPES), F.lit(True)), "unknown recipient type")
              .when(F.col("email_id").isNull(), "message not stored").when(F.col("person_id").isNull(), "person not stored"))
    entries = stored(entries.withColumn("reason", reason), "entries")
    # Rejected rows keep what is left of them; the rest is one row per message, person and type
    entries.where("reason is not null").select(*recipients.columns, "reason").write.parquet(f"{path}/quarantine")
    new_recipients = entries.where("reason is null").groupBy("email_id", "person_id", "recipient_type").agg(F.min("domain_id").alias("domain_id"))

    W.write_warehouse({"emails": new_emails, "persons": new_persons, "domains": new_domains, "email_recipients": new_recipients}, f"{path}/tables")
    after = W.read_warehouse(spark, f"{path}/tables")

    def lost(df: DataFrame, *refs: str) -> Column:
        return df.select(F.coalesce(F.sum(sum(F.col(f"{r}_lost").cast("long") for r in refs)), F.lit(0))).scalar()
    cleared = {"emails": lost(senders, "from_person_id", "from_domain_id"), "email_recipients": lost(entries, "domain_id")}
    quarantined = {"email_recipients": entries.where("reason is not null").select(F.count(F.lit(1))).scalar()}
    rows = []
    for name in ("emails", "persons", "domains", "email_recipients"):
        counts = tables[name].agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(name).alias("table"), "rows_before", cleared.get(name, F.lit(0)).cast("long").alias("cleared"),
            quarantined.get(name, F.lit(0)).cast("long").alias("quarantined"), after[name].select(F.count(F.lit(1))).scalar().alias("rows_after"))
        rows.append(counts.select("table", "rows_before", "cleared", (F.col("rows_before") - F.col("quarantined") - F.col("rows_after")).alias("merged"),
                                  "quarantined", "rows_after"))
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- erasure

REMOVED = "[removed]"


def address_pattern(address: str) -> str:
    """The address in any case, unless letters, digits or signs around it make it part of a longer one."""
    return (r"(?iu)(?<![\p{L}\p{N}_%+-])(?<![\p{L}\p{N}_%+-]\.)" + re.escape(address) + r"(?![\p{L}\p{N}_]|[.-][\p{L}\p{N}])")


def erase_person(spark: SparkSession, tables: dict[str, DataFrame], address: str, path: str) -> DataFrame:
    """Write all four tables without the person of ``address`` under ``path``; one row of counts per table.

    Their person rows, the messages they sent and their recipient entries go.
    In the texts of all other messages the address is replaced.
    """
    emails, persons, domains, recipients = (tables[t] for t in ("emails", "persons", "domains", "email_recipients"))
    wanted = clean_email(F.lit(address))
    gone = persons.where(clean_email(F.col("email")) == wanted).select("person_id")
    sent = emails.select("email_id", "from_person_id").join(gone.withColumnRenamed("person_id", "from_person_id"), "from_person_id", "left_semi")
    pattern = address_pattern(address.strip())

    def cleaned(name: str) -> Column:
        return F.regexp_replace(name, pattern, REMOVED)
    changed = F.coalesce(F.col("subject").rlike(pattern), F.lit(False)) | F.coalesce(F.col("body").rlike(pattern), F.lit(False))
    left = emails.join(gone.withColumnRenamed("person_id", "from_person_id"), "from_person_id", "left_anti")
    left = left.withColumn("_changed", changed).withColumn("_body", cleaned("body"))
    new_emails = left.select(*[{"subject": cleaned("subject"), "body": F.col("_body"),
                                "body_sha256": F.when(F.col("body").eqNullSafe(F.col("_body")), F.col("body_sha256")).otherwise(F.sha2("_body", 256))}
                               .get(c, F.col(c)).alias(c) for c in emails.columns])
    kept = recipients.join(gone, "person_id", "left_anti").join(sent.select("email_id"), "email_id", "left_anti")
    W.write_warehouse({"emails": new_emails, "persons": persons.join(gone, "person_id", "left_anti"), "domains": domains, "email_recipients": kept}, path)
    after = W.read_warehouse(spark, path)
    replaced = left.where("_changed").select(F.count(F.lit(1))).scalar()
    rows = []
    for name in ("emails", "persons", "domains", "email_recipients"):
        counts = tables[name].agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(name).alias("table"), "rows_before", (replaced if name == "emails" else F.lit(0)).cast("long").alias("rows_changed"),
            after[name].select(F.count(F.lit(1))).scalar().alias("rows_after"))
        rows.append(counts.select("table", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_changed", "rows_after"))
    return reduce(DataFrame.unionByName, rows)

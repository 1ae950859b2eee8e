"""A copy of a warehouse for sharing: numbered pseudonyms stand for all mail addresses, and conversations stay intact."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.functions import names as N
from mailframe.sources import warehouse as W

# A whole run of letters, digits and signs before '@'; it starts where the run or the search starts, so long texts are read once.
ADDRESS = r"(?:\G|(?<![\p{L}\p{Nd}._%+-]))[\p{L}\p{Nd}._%+-]++@[\p{L}\p{Nd}.-]*[\p{L}\p{Nd}]"
UNKNOWN = "[address]"


def pseudonym(person_id: Column) -> Column:
    return F.concat(F.lit("p"), person_id.cast("string"), F.lit("@removed.invalid"))


def addresses_in(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(ADDRESS), 0), F.array().cast("array<string>"))


def replaced_in(text: Column, known: Column) -> Column:
    """The text with each address replaced by what the map ``known`` has for it."""
    names = F.transform(addresses_in(text), lambda a: F.coalesce(F.try_element_at(known, F.lower(a)), F.lit(UNKNOWN)))
    parts = F.split(text, ADDRESS)
    woven = F.transform(F.array(names), lambda n: F.array_join(
        F.transform(parts, lambda part, i: F.concat(part, F.coalesce(F.get(n, i), F.lit("")))), ""))[0]
    return F.when(F.size(names) > 0, woven).otherwise(text)


def write_pseudonymised(spark: SparkSession, tables: dict[str, DataFrame], path: str, salt: str | None = None) -> DataFrame:
    """Write copies of all four tables under ``path``/tables; (email_id, subject, body, replaced) of each message.

    ``replaced`` counts the addresses in both texts.  Addresses of no stored
    person become '[address]'.  Message ids are hashed with ``salt``, a secret of
    this run unless given, so that replies still find what they answer.
    """
    emails, persons, domains, recipients = (tables[t] for t in ("emails", "persons", "domains", "email_recipients"))
    salt = salt or uuid.uuid4().hex
    found = emails.select("email_id", F.concat(addresses_in(F.col("subject")), addresses_in(F.col("body"))).alias("found")).where(F.size("found") > 0)
    found.write.parquet(f"{path}/work/found")
    found = spark.read.parquet(f"{path}/work/found")
    ids = persons.groupBy("email").agg(F.min("person_id").alias("person_id"))
    named = (found.select("email_id", F.explode(F.array_distinct(F.transform("found", F.lower))).alias("email")).distinct().join(ids, "email")
             .groupBy("email_id").agg(F.map_from_entries(F.collect_list(F.struct("email", pseudonym(F.col("person_id"))))).alias("known")))

    def hidden(token: Column) -> Column:
        return F.when(token != "", F.concat(F.lit("<"), F.substring(F.sha2(F.concat(F.lit(salt), token), 256), 1, 32), F.lit("@removed.invalid>"))).otherwise(token)
    rows = emails.join(named, "email_id", "left").withColumn("body", replaced_in(F.col("body"), F.col("known")))
    references = F.transform(F.regexp_extract_all("msg_references", F.lit(r"\S+"), 0), hidden)
    new = {"subject": replaced_in(F.col("subject"), F.col("known")), "body_sha256": F.sha2("body", 256), "folder": F.lit(None).cast("string"),
           "message_id": hidden(N.utrim(F.col("message_id"))), "in_reply_to": hidden(N.utrim(F.col("in_reply_to"))), "msg_references": F.array_join(references, " ")}
    copies = {
        "emails": rows.select(*[new.get(c, F.col(c)).alias(c) for c in emails.columns]),
        "persons": persons.withColumn("email", pseudonym(F.col("person_id"))).withColumn("display_name", F.lit(None).cast("string")),
        "domains": domains.withColumn("domain", F.concat(F.lit("d"), F.col("domain_id").cast("string"), F.lit(".invalid"))),
        "email_recipients": recipients,
    }
    W.write_warehouse(copies, f"{path}/tables")
    after = W.read_warehouse(spark, f"{path}/tables")["emails"]
    counts = found.select("email_id", F.size("found").cast("long").alias("n")).distinct()
    return after.select("email_id", "subject", "body").join(counts, "email_id", "left").select(
        "email_id", "subject", "body", F.coalesce("n", F.lit(0)).alias("replaced"))

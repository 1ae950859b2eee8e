"""The warehouse model: persons, domains, messages and the recipient bridge.

Input is the parsed staging table of :func:`mailframe.operators.messages.parsed_messages`
(one row per record with a non-NULL message).  First-seen order is
``seen = (src_seq, role from<to<cc<bcc, pos)``.

Plan shape at scale:

* mentions are produced by explode on the staging table (no shuffle);
* each dimension is one hash aggregate by its natural key with map-side
  partial aggregation (hot addresses are pre-combined per mapper), whose
  ``min(struct(...))`` picks first-seen order and the best display name
  associatively;
* dense ids come from :func:`mailframe.operators.ids.dense_ids` (bucketed, never a
  single-partition sort);
* the surviving record of each message key and all its ids are found on
  narrow columns; the text joins them once, by record number;
* key lookups are equi-joins that adaptive execution turns into broadcast
  joins when the dimension is measured small, and splits when a hot key
  skews them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.functions import addresses as A
from mailframe.functions import names as N
from mailframe.operators import messages as Mo
from mailframe.operators.ids import DEFAULT_BUCKET_WIDTH, dense_ids
from mailframe.session import written

EMAIL_COLUMNS = ["email_id", "message_id", "from_person_id", "from_domain_id", "sent_utc",
                 "year", "month", "day", "hour", "subject", "body", "body_sha256",
                 "in_reply_to", "msg_references", "folder", "is_auto", "is_internal"]


def dimension_mentions(parsed: DataFrame, keep: tuple[str, ...] = ("message_key",)) -> DataFrame:
    """Mentions feeding persons and domains: first From plus every To/Cc/Bcc, all records.

    Headers are enough for them; only ``message_key`` can need the body.  Names are not cleaned here:
    the same few entries come again and again.  ``x_from`` is NULL but for senders.
    """
    def tagged(role: str, entries: Column) -> Column:
        x_from = F.col("x_from") if role == "from" else F.lit(None).cast("string")
        return F.transform(entries, lambda x, i: F.struct(
            F.lit(role).alias("role"), F.lit(Mo.ROLE_RANK[role]).alias("role_rank"), i.alias("pos"),
            x["email"].alias("email"), x["entry"].alias("entry"), x_from.alias("x_from")))

    found = {role: A.address_entries(F.col(header)) for role, header in Mo.ROLE_HEADERS.items()}
    found["from"] = F.slice(found["from"], 1, 1)
    return parsed.select("src_seq", *keep, F.explode(F.concat(*[tagged(*x) for x in found.items()])).alias("m")).select(
        "src_seq", *keep, "m.*")


def best_name_struct(candidate: Column, seq: Column, rank: Column, pos: Column) -> Column:
    """Orders name offers: any name before none, clean before dirty, longer, then earlier."""
    offered = candidate.isNotNull() & (candidate != "")
    return F.struct(
        F.when(offered, 0).otherwise(1).alias("no_name"),
        F.when(offered & N.dirty_name(candidate), 1).otherwise(0).alias("dirty"),
        (-F.length(F.coalesce(candidate, F.lit("")))).alias("neg_len"),
        seq.alias("seq"), rank.alias("rank"), pos.alias("pos"),
        F.when(offered, candidate).alias("name"),
    )


def person_offers(mentions: DataFrame) -> DataFrame:
    """Per address: its first sighting and its best name offer (partial-aggregatable).

    Each distinct entry is cleaned once, whatever the number of messages that carry it.
    """
    entries = mentions.groupBy("email", "entry", "x_from").agg(F.min(F.struct("src_seq", "role_rank", "pos")).alias("seen"))
    named = Mo.with_sender_names(entries, "name", "email", "entry").withColumn("candidate", Mo.candidate(F.col("name")))
    return named.groupBy("email").agg(
        F.min("seen").alias("first"),
        F.min(best_name_struct(F.col("candidate"), F.col("seen.src_seq"), F.col("seen.role_rank"),
                               F.col("seen.pos"))).alias("best"),
    )


def domain_sightings(addresses: DataFrame) -> DataFrame:
    """Per domain, its first sighting, from the ``first`` of each of its addresses."""
    return (addresses.withColumn("domain", A.domain_of(F.col("email"))).filter(F.col("domain").isNotNull())
            .groupBy("domain").agg(F.min("first").alias("first"))
            .select("domain", F.col("first.src_seq").alias("f_seq"), F.col("first.role_rank").alias("f_rank"),
                    F.col("first.pos").alias("f_pos")))


def persons(mentions: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    return numbered_persons(person_offers(mentions), bucket_width)


def domains(mentions: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    addresses = mentions.groupBy("email").agg(F.min(F.struct("src_seq", "role_rank", "pos")).alias("first"))
    return numbered_domains(addresses, bucket_width)


def numbered_persons(offers: DataFrame, bucket_width: int) -> DataFrame:
    offers = offers.select(
        "email",
        F.col("first.src_seq").alias("f_seq"), F.col("first.role_rank").alias("f_rank"),
        F.col("first.pos").alias("f_pos"),
        F.col("best.name").alias("display_name"))
    ided = dense_ids(offers, ["f_seq", "f_rank", "f_pos"], "person_id", bucket_width)
    return ided.select("person_id", "display_name", "email")


def numbered_domains(addresses: DataFrame, bucket_width: int) -> DataFrame:
    ided = dense_ids(domain_sightings(addresses), ["f_seq", "f_rank", "f_pos"], "domain_id", bucket_width)
    return ided.select("domain_id", "domain")


def dimensions(mentions: DataFrame, bucket_width: int, stage) -> tuple[DataFrame, DataFrame]:
    """Persons and domains, each worked out once from one pass over the mentions."""
    offers = stage(person_offers(mentions), "offers")
    return (stage(numbered_persons(offers, bucket_width), "persons"),
            stage(numbered_domains(offers, bucket_width), "domains"))


def numbered(parsed: DataFrame) -> DataFrame:
    """Add ``record``, a number of its own for every row, repeated rows included."""
    return parsed.withColumn("record", F.monotonically_increasing_id())


def survivors(parsed: DataFrame) -> DataFrame:
    """(message_key, record, from_email) of the first record (smallest src_seq) of each message key.

    No text takes part, and repeated messages are combined before the shuffle.
    """
    firsts = parsed.groupBy("message_key").agg(F.min(F.struct("src_seq", "record", "from_email")).alias("s"))
    return firsts.select("message_key", "s.record", "s.from_email")


def email_keys(parsed: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """message_key -> email_id numbered by the key's smallest src_seq."""
    firsts = parsed.groupBy("message_key").agg(F.min("src_seq").alias("first_seq"))
    return dense_ids(firsts, ["first_seq"], "email_id", bucket_width).select("message_key", "email_id")


def person_keys(persons_df: DataFrame, domains_df: DataFrame) -> DataFrame:
    """email -> (person_id, domain_id): one lookup table for both foreign keys."""
    p = persons_df.select("email", "person_id").withColumn("domain", A.domain_of(F.col("email")))
    return p.join(domains_df, "domain", "left").select("email", "person_id", "domain_id")


def emails(parsed: DataFrame, keys: DataFrame, pkeys: DataFrame) -> DataFrame:
    """One row for each message key in ``keys``.  ``parsed`` is a stored table of numbered records with senders."""
    ids = (survivors(parsed).join(keys, "message_key")
           .join(pkeys.withColumnRenamed("email", "from_email"), "from_email", "left")
           .select("record", "email_id", "person_id", "domain_id"))
    out = parsed.join(ids, "record")
    return out.select(
        "email_id",
        F.col("message_key").alias("message_id"),
        F.col("person_id").alias("from_person_id"),
        F.col("domain_id").alias("from_domain_id"),
        "sent_utc", "year", "month", "day", "hour", "subject", "body", "body_sha256",
        "in_reply_to", "msg_references",
        F.col("file").alias("folder"),
        F.lit(False).alias("is_auto"), F.lit(False).alias("is_internal"),
    )


def email_recipients(mentions: DataFrame, keys: DataFrame, pkeys: DataFrame) -> DataFrame:
    """Distinct (message, person, role) over every record's To/Cc/Bcc, duplicates included.

    ``mentions`` are the dimension mentions (they carry ``message_key``).
    Repeated mentions are removed before the joins, so the shuffles carry
    one row per (message key, address, role).
    """
    m = mentions.filter(F.col("role") != "from")
    distinct = m.select("message_key", "email", F.col("role").alias("recipient_type")).distinct()
    return (distinct.join(keys, "message_key")
            .join(pkeys, "email")
            .select("email_id", "person_id", "domain_id", "recipient_type"))


class Warehouse:
    """The four tables of one load, as lazy DataFrames."""

    def __init__(self, emails_df, persons_df, domains_df, recipients_df, keys_df):
        self.emails = emails_df
        self.persons = persons_df
        self.domains = domains_df
        self.email_recipients = recipients_df
        self.email_keys = keys_df

    def tables(self) -> dict[str, DataFrame]:
        return {"emails": self.emails, "persons": self.persons, "domains": self.domains,
                "email_recipients": self.email_recipients}


def build_warehouse(parsed: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                    stage=written) -> Warehouse:
    """All four tables from the parsed staging table.

    ``stage(df, name)`` materialises the intermediate results that several
    outputs share (parsed rows with senders, mentions, dimensions, keys), e.g. as a
    checkpoint or a written table, so they are computed once.
    """
    with_sender = stage(numbered(Mo.with_from_entry(parsed)), "parsed")
    mentions = stage(dimension_mentions(with_sender), "mentions")
    parsed = with_sender
    persons_df, domains_df = dimensions(mentions, bucket_width, stage)
    keys = stage(email_keys(parsed, bucket_width), "keys")
    pkeys = person_keys(persons_df, domains_df)
    emails_df = emails(with_sender, keys, pkeys)
    recipients_df = email_recipients(mentions, keys, pkeys)
    return Warehouse(emails_df, persons_df, domains_df, recipients_df, keys)


def build_links(parsed: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, stage=written) -> Warehouse:
    """The warehouse without ``emails``: no subject or body is staged for it."""
    slim = stage(Mo.with_from_entry(parsed).drop("subject", "body", "in_reply_to", "msg_references"), "parsed")
    mentions = stage(dimension_mentions(slim), "mentions")
    persons_df, domains_df = dimensions(mentions, bucket_width, stage)
    keys = email_keys(slim, bucket_width)
    recipients_df = email_recipients(mentions, keys, person_keys(persons_df, domains_df))
    return Warehouse(None, persons_df, domains_df, recipients_df, keys)


def surrogate_keys(wh: Warehouse) -> DataFrame:
    e = wh.email_keys.select(F.lit("email").alias("kind"), F.col("message_key").alias("natural_key"),
                             F.col("email_id").alias("id"))
    p = wh.persons.select(F.lit("person").alias("kind"), F.col("email").alias("natural_key"),
                          F.col("person_id").alias("id"))
    d = wh.domains.select(F.lit("domain").alias("kind"), F.col("domain").alias("natural_key"),
                          F.col("domain_id").alias("id"))
    return e.unionByName(p).unionByName(d)

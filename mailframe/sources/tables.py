"""Declared schemas of the archive tables and a reader for them.

Raw exports (``mail_raw``, ``mail_batch``), review labels, raw contacts and
the four tables of a stored warehouse.  Reads always name their columns so
that Catalyst prunes the Parquet scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_MAIL = T.StructType([
    T.StructField("src_seq", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MAIL_LABELS = T.StructType([
    T.StructField("src_seq", T.LongType()),
    T.StructField("is_auto", T.BooleanType()),
    T.StructField("labeller", T.StringType()),
])

RAW_CONTACTS = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("raw_name", T.StringType()),
    T.StructField("email", T.StringType()),
])

DOMAINS = T.StructType([
    T.StructField("domain_id", T.LongType()),
    T.StructField("domain", T.StringType()),
])

PERSONS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("email", T.StringType()),
])

EMAILS = T.StructType([
    T.StructField("email_id", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("from_person_id", T.LongType()),
    T.StructField("from_domain_id", T.LongType()),
    T.StructField("sent_utc", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("body_sha256", T.StringType()),
    T.StructField("in_reply_to", T.StringType()),
    T.StructField("msg_references", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("is_auto", T.BooleanType()),
    T.StructField("is_internal", T.BooleanType()),
])

RECIPIENTS = T.StructType([
    T.StructField("email_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("domain_id", T.LongType()),
    T.StructField("recipient_type", T.StringType()),
])

SCHEMAS = {
    "mail_raw": RAW_MAIL,
    "mail_batch": RAW_MAIL,
    "mail_labels": MAIL_LABELS,
    "raw_contacts": RAW_CONTACTS,
    "stored_domains": DOMAINS,
    "stored_persons": PERSONS,
    "stored_emails": EMAILS,
    "stored_recipients": RECIPIENTS,
}

# The warehouse's own table names and the schema each one is written with.
WAREHOUSE_TABLES = {
    "emails": EMAILS,
    "persons": PERSONS,
    "domains": DOMAINS,
    "email_recipients": RECIPIENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one archive table by name, with its declared column order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that has fewer partitions than the cluster has cores.

    Large inputs arrive in many files and row groups and are left alone (no
    extra shuffle); a small raw export stored as one row group would
    otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stored_warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four stored warehouse tables under their warehouse names."""
    return {
        "emails": read_table(spark, tables_dir, "stored_emails"),
        "persons": read_table(spark, tables_dir, "stored_persons"),
        "domains": read_table(spark, tables_dir, "stored_domains"),
        "email_recipients": read_table(spark, tables_dir, "stored_recipients"),
    }

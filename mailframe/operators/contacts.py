"""Contact cleaning over a (contact_id, raw_name, email) table.

Each stage of display-name cleaning is exposed as its own query so a data
team can inspect where a name changed; :func:`contact_directory` folds the
cleaned rows into one entry per address with a partial-aggregatable
``min(struct(...))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.functions import addresses as A
from mailframe.functions import names as N


def _stages(contacts: DataFrame) -> DataFrame:
    df = contacts.withColumn("name_decoded", N.decoded(F.col("raw_name")))
    return (df.withColumn("name_no_dn", N.without_dn(F.col("name_decoded")))
              .withColumn("name_trimmed", N.trimmed(F.col("name_no_dn")))
              .withColumn("name_reordered", N.reordered(F.col("name_trimmed")))
              .withColumn("name_cased", N.cased(F.col("name_reordered"))))


def names_decoded(contacts: DataFrame) -> DataFrame:
    return _stages(contacts).select("contact_id", "name_decoded")


def names_without_dn(contacts: DataFrame) -> DataFrame:
    return _stages(contacts).select("contact_id", "name_no_dn")


def names_trimmed(contacts: DataFrame) -> DataFrame:
    return _stages(contacts).select("contact_id", "name_trimmed")


def names_reordered(contacts: DataFrame) -> DataFrame:
    return _stages(contacts).select("contact_id", "name_reordered")


def names_cased(contacts: DataFrame) -> DataFrame:
    return _stages(contacts).select("contact_id", "name_cased")


def names_from_address(contacts: DataFrame) -> DataFrame:
    return contacts.select("contact_id", N.from_address(F.col("email")).alias("derived_name"))


def normalized_contacts(contacts: DataFrame) -> DataFrame:
    email_clean = N.clean_email(F.col("email"))
    df = contacts.withColumn("email_clean", email_clean)
    return N.with_normalized_name(df, "raw_name", "email_clean", "display_name")


def names_normalized(contacts: DataFrame) -> DataFrame:
    return normalized_contacts(contacts).select("contact_id", "email_clean", "display_name")


def address_domains(contacts: DataFrame) -> DataFrame:
    return contacts.select("contact_id", A.domain_of(F.col("email")).alias("domain"))


def contact_directory(contacts: DataFrame) -> DataFrame:
    """One entry per cleaned address: its domain, row count and longest display name."""
    df = normalized_contacts(contacts).filter(F.col("email_clean").contains("@"))
    named = F.col("display_name").isNotNull() & (F.col("display_name") != "")
    best = F.min(F.when(named, F.struct((-F.length("display_name")).alias("neg_len"),
                                        F.col("contact_id").alias("cid"),
                                        F.col("display_name").alias("name"))))
    agg = df.groupBy("email_clean").agg(F.count(F.lit(1)).alias("contacts"), best.alias("best"))
    return agg.select(F.col("email_clean").alias("email"),
                      A.domain_of(F.col("email_clean")).alias("domain"),
                      "contacts", F.col("best.name").alias("display_name"))

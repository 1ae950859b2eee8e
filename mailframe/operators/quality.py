"""Data-quality checks over a stored warehouse.

Parquet enforces no keys, so the warehouse's rules (primary keys,
uniqueness, not-null, recipient types and references) are audited with
aggregations and anti joins.  Every check is a distributed aggregate that
returns a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECIPIENT_TYPES = ["to", "cc", "bcc"]


def table_counts(emails: DataFrame, persons: DataFrame, domains: DataFrame) -> DataFrame:
    """One row with the three row counts, each computed as a scalar subquery."""
    e = emails.select(F.count(F.lit(1))).scalar()
    p = persons.select(F.count(F.lit(1))).scalar()
    d = domains.select(F.count(F.lit(1))).scalar()
    return emails.sparkSession.range(1).select(
        e.alias("emails"), p.alias("persons"), d.alias("domains"))


def dated_messages(emails: DataFrame) -> DataFrame:
    return emails.agg(F.count("sent_utc").alias("with_date"))


def date_part_coverage(emails: DataFrame) -> DataFrame:
    """Non-NULL count per calendar part; sum() makes all four NULL on an empty table."""
    return emails.agg(*[F.sum(F.col(c).isNotNull().cast("long")).alias(f"{c}_ok")
                        for c in ("year", "month", "day", "hour")])


def duplicate_bodies(emails: DataFrame, k: int = 20) -> DataFrame:
    groups = emails.groupBy("body_sha256").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") > 1)
    return groups.orderBy(F.desc("c"), F.asc_nulls_first("body_sha256")).limit(k)


def named_persons(persons: DataFrame) -> DataFrame:
    named = F.col("display_name").isNotNull() & (F.col("display_name") != "")
    return persons.agg(F.count(F.when(named, F.lit(1))).alias("named_persons"))


def _key_violations(df: DataFrame, col: str, rule: str, count_nulls: bool = True) -> DataFrame:
    """Rows whose key is NULL (when counted) or shared with another row."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("c"))
    bad = (F.col(col).isNull() if count_nulls else F.lit(False)) | \
        (F.col(col).isNotNull() & (F.col("c") > 1))
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("c"))), F.lit(0)).alias("violations")) \
        .select(F.lit(rule).alias("rule"), F.col("violations").cast("long"))


def _orphans(child: DataFrame, col: str, parent: DataFrame, pcol: str, rule: str) -> DataFrame:
    keys = parent.select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull()).distinct()
    missing = child.select(col).filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(rule).alias("rule"), F.col("violations").cast("long"))


def constraint_violations(emails: DataFrame, persons: DataFrame, domains: DataFrame,
                          recipients: DataFrame) -> DataFrame:
    """One row per rule with the number of offending rows; all rules always present."""
    rec_pk = (recipients.groupBy("email_id", "person_id", "recipient_type")
              .agg(F.count(F.lit(1)).alias("c"))
              .agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("violations"))
              .select(F.lit("recipients_pk").alias("rule"), F.col("violations").cast("long")))
    not_null = recipients.agg(
        F.count(F.when(F.col("email_id").isNull() | F.col("person_id").isNull(), F.lit(1))).alias("violations")
    ).select(F.lit("recipients_not_null").alias("rule"), F.col("violations").cast("long"))
    bad_type = recipients.agg(
        F.count(F.when(F.col("recipient_type").isNotNull()
                       & ~F.col("recipient_type").isin(*RECIPIENT_TYPES), F.lit(1))).alias("violations")
    ).select(F.lit("recipients_type").alias("rule"), F.col("violations").cast("long"))
    parts = [
        _key_violations(emails, "email_id", "emails_pk"),
        _key_violations(emails, "message_id", "emails_message_id_unique", count_nulls=False),
        _key_violations(persons, "person_id", "persons_pk"),
        _key_violations(persons, "email", "persons_email_unique"),
        _key_violations(domains, "domain_id", "domains_pk"),
        _key_violations(domains, "domain", "domains_domain_unique"),
        not_null, rec_pk, bad_type,
        _orphans(emails, "from_person_id", persons, "person_id", "emails_from_person_fk"),
        _orphans(emails, "from_domain_id", domains, "domain_id", "emails_from_domain_fk"),
        _orphans(recipients, "email_id", emails, "email_id", "recipients_email_fk"),
        _orphans(recipients, "person_id", persons, "person_id", "recipients_person_fk"),
        _orphans(recipients, "domain_id", domains, "domain_id", "recipients_domain_fk"),
    ]
    return reduce(DataFrame.unionByName, parts)


def sanity_figures(emails: DataFrame, persons: DataFrame, domains: DataFrame) -> DataFrame:
    """Every sanity check as (check, value); calendar coverage is 0 rather than NULL when empty."""
    e = emails.agg(
        F.count(F.lit(1)).alias("emails"),
        F.count("sent_utc").alias("with_date"),
        *[F.count(c).alias(f"{c}_ok") for c in ("year", "month", "day", "hour")])
    p = persons.agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("display_name").isNotNull() & (F.col("display_name") != ""), F.lit(1)))
        .alias("named_persons"))
    d = domains.agg(F.count(F.lit(1)).alias("domains"))
    dup = (emails.groupBy("body_sha256").agg(F.count(F.lit(1)).alias("c"))
           .agg(F.count(F.when(F.col("c") > 1, F.lit(1))).alias("duplicate_body_groups")))

    def rows(df: DataFrame, cols: list[str]) -> DataFrame:
        stack = ", ".join(f"'{c}', cast({c} as bigint)" for c in cols)
        return df.selectExpr(f"stack({len(cols)}, {stack}) as (check, value)")

    return reduce(DataFrame.unionByName, [
        rows(e, ["emails"]), rows(p, ["persons"]), rows(d, ["domains"]),
        rows(e, ["with_date", "year_ok", "month_ok", "day_ok", "hour_ok"]),
        rows(p, ["named_persons"]), rows(dup, ["duplicate_body_groups"]),
    ])

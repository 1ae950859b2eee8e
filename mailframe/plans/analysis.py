"""Entry points for analysts: SQL over the warehouse, the report run and the sanity run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.operators import quality, reports
from mailframe.sources.warehouse import register_views

FLAT_VIEW = "emails_flat"

# A parameterised example over the flat view: one sender's mail in a period.
EXAMPLE_SQL = """
SELECT email_id, sent_utc, subject, from_email
FROM emails_flat
WHERE sent_utc >= :start AND sent_utc < :end
"""


def register_warehouse(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register emails, persons, domains, email_recipients and emails_flat; return the flat view."""
    register_views(spark, tables)
    flat = reports.emails_flat(tables["emails"], tables["persons"], tables["email_recipients"])
    flat.createOrReplaceTempView(FLAT_VIEW)
    return spark.table(FLAT_VIEW)


def warehouse_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str,
                  params: dict | None = None) -> DataFrame:
    """Run user SQL with named parameters (``:name``) over the registered warehouse views."""
    register_warehouse(spark, tables)
    return spark.sql(sql, args=params or {})


def report_run(tables: dict[str, DataFrame], term: str = "contract") -> DataFrame:
    """Daily volume, top senders and keyword hits as one long table.

    Columns: report, item (day, sender or email id), n, sent_utc, detail
    (subject and context for keyword hits).
    """
    daily = reports.daily_volume(tables["emails"]).select(
        F.lit("daily_volume").alias("report"), F.col("day").cast("string").alias("item"), "n",
        F.lit(None).cast("timestamp").alias("sent_utc"), F.lit(None).cast("string").alias("detail"))
    top = reports.top_senders(tables["emails"], tables["persons"]).select(
        F.lit("top_senders").alias("report"), F.col("sender").alias("item"), "n",
        F.lit(None).cast("timestamp").alias("sent_utc"), F.lit(None).cast("string").alias("detail"))
    hits = reports.keyword_hits(tables["emails"], term).select(
        F.lit("keyword_hits").alias("report"), F.col("email_id").cast("string").alias("item"),
        F.lit(None).cast("long").alias("n"), "sent_utc",
        F.concat_ws(" | ", F.col("subject"), F.col("context")).alias("detail"))
    return daily.unionByName(top).unionByName(hits)


def sanity_run(tables: dict[str, DataFrame], out_path: str | None = None) -> DataFrame:
    """Every sanity figure as (check, value); appended with the run time to ``out_path``."""
    figures = quality.sanity_figures(tables["emails"], tables["persons"], tables["domains"])
    if out_path:
        run_at = datetime.now(timezone.utc)
        figures.withColumn("run_at", F.lit(run_at)).coalesce(1).write.mode("append").parquet(out_path)
        return figures.sparkSession.read.parquet(out_path).filter(F.col("run_at") == F.lit(run_at)) \
            .select("check", "value")
    return figures


def example_params() -> dict:
    return {"start": datetime(2001, 1, 1, tzinfo=timezone.utc),
            "end": datetime(2002, 1, 1, tzinfo=timezone.utc)}

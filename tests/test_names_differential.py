"""Cleaned contact names, stage by stage: expected values written by hand, and what must hold for every contact."""

import pytest
from pyspark.sql import functions as F

from mailframe.operators import contacts
from mailframe.sources.tables import read_table

# Invented names: raw name, then what each stage makes of it.
STAGES = [
    ("=?us-ascii?q?a?= =?utf-8?q?b?=", "ab", "ab", "ab", "ab", "Ab"),
    ("[Roe, RICHARD]", "[Roe, RICHARD]", "[Roe, RICHARD]", "Roe, RICHARD", "RICHARD Roe", "RICHARD Roe"),
    ("Lee,", "Lee,", "Lee,", "Lee,", "Lee,", "Lee,"),
    ("Payroll, Dept", "Payroll, Dept", "Payroll, Dept", "Payroll, Dept", "Payroll, Dept", "Payroll, Dept"),
    ("van der BERG,  anna-LISA", "van der BERG,  anna-LISA", "van der BERG,  anna-LISA", "van der BERG, anna-LISA",
     "anna-LISA van der BERG", "Anna-Lisa Van Der BERG"),
]


def test_stages(spark):
    df = spark.createDataFrame([(i, row[0], None) for i, row in enumerate(STAGES)], "contact_id long, raw_name string, email string")
    stages = [contacts.names_decoded, contacts.names_without_dn, contacts.names_trimmed, contacts.names_reordered, contacts.names_cased]
    for at, stage in enumerate(stages, 1):
        got = {r[0]: r[1] for r in stage(df).collect()}
        assert got == {i: row[at] for i, row in enumerate(STAGES)}, stage.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_names_stay_clean(spark, data_dir, scale):
    df = read_table(spark, str(data_dir / scale), "raw_contacts")
    clean = contacts.names_normalized(df).where("display_name IS NOT NULL").cache()
    assert clean.count() > 0
    assert clean.where(F.col("display_name").rlike(r"@|(?i)/O=|\s\s|^\s|\s$") | ~F.col("display_name").rlike(r"\p{L}.*\p{L}")).count() == 0
    assert clean.where(F.col("email_clean") != F.lower(F.trim("email_clean"))).count() == 0
    again = clean.select("contact_id", F.col("display_name").alias("raw_name"), F.lit(None).cast("string").alias("email")).where("NOT raw_name LIKE '%,%'")
    changed = contacts.names_normalized(again).join(again, "contact_id").where("NOT display_name <=> raw_name")
    assert changed.where(~F.col("raw_name").rlike("[&()\\[\\]'\"]")).count() == 0

"""Plan checks: pruned scans, pushed filters, no row-at-a-time Python, no global sort for ids."""

import pytest

from mailframe import jobs
from mailframe.operators import messages, model
from mailframe.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_volume", "top_senders", "emails_flat", "hour_weekday_activity",
                                  "correspondence_edges"])
def test_reports_never_read_bodies(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    for part in p.split("ReadSchema: ")[1:]:
        assert "body:" not in part.split("\n")[0]


def test_contacts_are_found_without_parsing_bodies(spark, data_dir):
    raw = read_table(spark, str(data_dir / "sf0.01"), "mail_raw")
    for build in (model.persons, model.domains):
        p = plan(build(model.dimension_mentions(messages.with_headers(raw), keep=())))
        assert "body" not in p and "sha2" not in p


def test_names_are_cleaned_after_equal_entries_are_combined(spark, data_dir):
    mentions = model.dimension_mentions(messages.with_headers(read_table(spark, str(data_dir / "sf0.01"), "mail_raw")), keep=())
    assert "ArrowEvalPython" not in plan(mentions) and "ArrowEvalPython" in plan(model.person_offers(mentions))


def test_late_records_are_found_with_few_looks_at_the_date_header(spark, data_dir):
    assert plan(jobs.late_arrivals(spark, str(data_dir / "sf0.01"))).count("^Date:") <= 2


def test_range_filter_reaches_the_scan(spark, data_dir):
    p = plan(jobs.messages_in_range(spark, str(data_dir / "sf0.01")))
    assert "PushedFilters: [IsNotNull(sent_utc), GreaterThanOrEqual(sent_utc" in p


@pytest.mark.parametrize("name", ["address_mentions", "message_bodies", "senders", "names_normalized"])
def test_python_only_in_arrow_batches(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    assert "BatchEvalPython" not in p


def test_dense_ids_number_rows_within_buckets(spark, data_dir):
    """The row_number over data rows is partitioned by bucket; only bucket counts see one partition."""
    import re
    p = plan(jobs.persons(spark, str(data_dir / "sf0.01")))
    windows = re.findall(r"Window \[(.*?)\], \[(.*?)\]", p)
    numbering = [w for w in windows if "row_number()" in w[0]]
    assert numbering and all("_bucket" in partition for _, partition in numbering)


def test_a_load_works_out_persons_domains_and_keys_once(spark, data_dir):
    wh = model.build_warehouse(messages.parsed_messages(read_table(spark, str(data_dir / "sf0.001"), "mail_raw")))
    for df in (wh.persons, wh.domains, wh.email_keys):
        assert "Aggregate" not in plan(df)


def test_all_headers_come_from_one_reading_of_the_block(spark, data_dir):
    raw = read_table(spark, str(data_dir / "sf0.001"), "mail_raw")
    assert "^Subject:" not in plan(messages.with_headers(raw).select("subject", "to_hdr"))

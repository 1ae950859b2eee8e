"""The warehouse model on a hand-made archive, plus load invariants."""

import datetime
import hashlib

import pytest

from mailframe.operators import messages as Mo
from mailframe.operators import model as Md
from mailframe.operators import quality, reports
from mailframe.plans import analysis

UTC = datetime.timezone.utc

# Six invented records: a duplicate Message-ID, a later namesake, two
# messages without an id sharing a body, and a NULL cell.
ARCHIVE = [
    (1, "Message-ID: <1@a.test>\nDate: Mon, 14 May 2001 23:30:00 -0700 (PDT)\nFrom: \"Doe, Jane\" <JD@a.test>\n"
        "To: bo.li@b.test, bo.li@b.test\nCc: bo.li@b.test\n\nthe contract"),
    (2, "Message-ID: <1@a.test>\nDate: 16 May 2001 08:00:00 +0000\nFrom: zed@c.test\nTo: amy@a.test\n\nother"),
    (3, "Message-ID: <2@a.test>\nDate: 15 Jun 2001 08:00:00 +0000\nFrom: Jane Marie Doe <jd@a.test>\n\n"
        "the contract"),
    (4, "Date: junk\n\nhello"),
    (5, "Subject: none\n\nhello"),
    (6, None),
]


def archive_df(spark, records=ARCHIVE):
    data = [(s, f"o/inbox/{s}.", m, datetime.datetime(2001, 7, 1, tzinfo=UTC)) for s, m in records]
    return spark.createDataFrame(data, "src_seq long, file string, message string, loaded_at timestamp")


@pytest.fixture(scope="module")
def warehouse(spark):
    wh = Md.build_warehouse(Mo.parsed_messages(archive_df(spark)))
    return {name: df.cache() for name, df in wh.tables().items()}


def test_emails(warehouse):
    rows = {r.email_id: r for r in warehouse["emails"].collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].message_id == "<1@a.test>" and rows[1].folder == "o/inbox/1."
    assert rows[3].message_id == hashlib.sha256(b"hello").hexdigest()
    assert rows[1].sent_utc == datetime.datetime(2001, 5, 15, 6, 30)
    assert (rows[1].year, rows[1].month, rows[1].day, rows[1].hour) == (2001, 5, 15, 6)
    assert rows[3].sent_utc is None and rows[3].from_person_id is None
    assert rows[1].is_auto is False and rows[1].is_internal is False


def test_dimensions(warehouse):
    persons = sorted((r.person_id, r.email, r.display_name) for r in warehouse["persons"].collect())
    assert persons == [(1, "jd@a.test", "Jane Marie Doe"), (2, "bo.li@b.test", "Bo Li"),
                       (3, "zed@c.test", "Zed"), (4, "amy@a.test", "Amy")]
    domains = sorted((r.domain_id, r.domain) for r in warehouse["domains"].collect())
    assert domains == [(1, "a.test"), (2, "b.test"), (3, "c.test")]


def test_recipients_of_dropped_duplicates_attach_to_survivor(warehouse):
    got = sorted(tuple(r) for r in warehouse["email_recipients"].collect())
    assert got == [(1, 2, 2, "cc"), (1, 2, 2, "to"), (1, 4, 1, "to")]


def test_reports_on_the_model(warehouse):
    e, p, d, r = (warehouse[k] for k in ("emails", "persons", "domains", "email_recipients"))
    daily = [(x.day.isoformat(), x.n) for x in reports.daily_volume(e).collect()]
    assert daily == [("2001-05-15", 1), ("2001-06-15", 1)]
    assert [(x.sender, x.n) for x in reports.top_senders(e, p).collect()] == [("Jane Marie Doe", 2)]
    assert sorted(x.email_id for x in reports.keyword_hits(e, "contract").collect()) == [1, 2]
    lists = {x.email_id: (x.to_emails, x.cc_emails) for x in reports.recipient_lists(e, r, p).collect()}
    assert lists == {1: ("amy@a.test,bo.li@b.test", "bo.li@b.test"), 2: (None, None), 3: (None, None)}
    assert tuple(quality.table_counts(e, p, d).first()) == (3, 4, 3)
    assert quality.dated_messages(e).first()[0] == 2
    assert tuple(quality.date_part_coverage(e).first()) == (2, 2, 2, 2)
    dup = quality.duplicate_bodies(e).collect()
    assert len(dup) == 1 and dup[0].c == 2
    assert quality.named_persons(p).first()[0] == 4
    assert all(x.violations == 0 for x in quality.constraint_violations(e, p, d, r).collect())


def test_empty_table_coverage_is_null(spark):
    empty = spark.createDataFrame([], "year int, month int, day int, hour int")
    assert tuple(quality.date_part_coverage(empty).first()) == (None, None, None, None)


def test_constraint_violations_find_planted_rows(spark, warehouse):
    e = warehouse["emails"]
    bad_r = spark.createDataFrame([(1, 2, 2, "to"), (1, 2, 2, "to"), (9, 99, None, "CC"), (None, 1, 1, None)],
                                  "email_id long, person_id long, domain_id long, recipient_type string")
    got = {x.rule: x.violations for x in
           quality.constraint_violations(e, warehouse["persons"], warehouse["domains"], bad_r).collect()}
    assert got["recipients_pk"] == 2
    assert got["recipients_type"] == 1
    assert got["recipients_not_null"] == 1
    assert got["recipients_email_fk"] == 1
    assert got["recipients_person_fk"] == 1
    assert len(got) == 14


def _tables(wh):
    return {name: sorted(tuple(r) for r in df.collect()) for name, df in wh.items()}


def test_partition_count_does_not_change_results(spark, warehouse):
    spread = archive_df(spark).repartition(5)
    wh = Md.build_warehouse(Mo.parsed_messages(spread), bucket_width=1)
    assert _tables(wh.tables()) == _tables(warehouse)


def test_surrogate_keys_follow_first_sight(spark):
    got = Md.surrogate_keys(Md.build_links(Mo.parsed_messages(archive_df(spark)))).collect()
    assert {tuple(r) for r in got} == {
        ("email", "<1@a.test>", 1), ("email", "<2@a.test>", 2), ("email", hashlib.sha256(b"hello").hexdigest(), 3),
        ("person", "jd@a.test", 1), ("person", "bo.li@b.test", 2), ("person", "zed@c.test", 3), ("person", "amy@a.test", 4),
        ("domain", "a.test", 1), ("domain", "b.test", 2), ("domain", "c.test", 3)}
    assert len(got) == 10


def test_repeated_records_give_one_message(spark):
    twice = archive_df(spark, [ARCHIVE[0], ARCHIVE[0], ARCHIVE[2]])
    got = Md.build_warehouse(Mo.parsed_messages(twice)).emails.collect()
    assert sorted((r.email_id, r.message_id, r.body) for r in got) \
        == [(1, "<1@a.test>", "the contract"), (2, "<2@a.test>", "the contract")]


def test_name_candidates(spark):
    records = [(1, "From: \"Doe, Jane\" <jd@a.test>, bo.li@b.test\nTo: \"a > b\" <q@c.test>\n"
                   "Cc: amy@a.test\n\nhello"),
               (2, "From: 9@c.test\nX-From: Zed Quill\n\nhello"), (3, None)]
    got = Mo.name_candidates(archive_df(spark, records)).collect()
    assert sorted(map(tuple, got)) == [
        (1, "cc", 0, "amy@a.test", "Amy"), (1, "from", 0, "jd@a.test", "Jane Doe"),
        (1, "from", 1, "bo.li@b.test", "Bo Li"), (1, "to", 0, "q@c.test", None),
        (2, "from", 0, "9@c.test", "Zed Quill")]


def test_sql_with_parameters_over_tables_and_flat_view(spark, warehouse):
    found = analysis.warehouse_sql(spark, warehouse, analysis.EXAMPLE_SQL,
                                   {"start": datetime.datetime(2001, 5, 1, tzinfo=UTC),
                                    "end": datetime.datetime(2001, 6, 1, tzinfo=UTC)})
    assert {(r.email_id, r.from_email) for r in found.collect()} == {(1, "jd@a.test")}
    named = analysis.warehouse_sql(spark, warehouse, "SELECT person_id FROM persons WHERE email = :who",
                                   {"who": "x' OR 'a' = 'a"})
    assert named.count() == 0

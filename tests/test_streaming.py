"""Streams over landed mail: one sink row for each message, restarts, and arrival order."""

import datetime

from mailframe.streaming import ingest

COLUMNS = "src_seq long, file string, message string, loaded_at timestamp"


def mail(key, sender="amy@a.test"):
    """An invented message; the same key means a copy of it."""
    return f"Message-ID: <{key}@a.test>\nDate: 14 May 2001 08:00:00 +0000\nFrom: {sender}\n\ntext"


def at(minute):
    return datetime.datetime(2001, 7, 1, 0, minute, tzinfo=datetime.timezone.utc)


def land(spark, landing, name, records):
    rows = [(seq, "f", message, at(minute)) for seq, message, minute in records]
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(f"{landing}/{name}")


def run(spark, root):
    stream = ingest.raw_stream(spark, f"{root}/landing/*")
    ingest.start_first_arrivals(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()


def test_each_message_is_written_once_whatever_comes_later(spark, tmp_path):
    root, landing, out = str(tmp_path), f"{tmp_path}/landing", f"{tmp_path}/out"
    land(spark, landing, "1", [(7, mail("a"), 1), (3, mail("a"), 1), (4, mail("b", "zed@c.test"), 2), (5, None, 2)])
    run(spark, root)
    first = {r.message_key: (r.src_seq, r.copies) for r in ingest.first_arrivals(spark, out).collect()}
    assert first == {"<a@a.test>": (3, 2), "<b@a.test>": (4, 1)}

    land(spark, landing, "2", [(1, mail("a"), 5), (8, mail("c"), 5)])
    land(spark, landing, "3", [(2, mail("a"), 6), (9, mail("c"), 6)])
    run(spark, root)
    run(spark, root)  # nothing new has landed
    sink = [(r.message_key, r.src_seq, r.from_email) for r in ingest.new_messages(spark, out).collect()]
    assert sorted(sink) == [("<a@a.test>", 3, "amy@a.test"), ("<b@a.test>", 4, "zed@c.test"),
                            ("<c@a.test>", 8, "amy@a.test")]
    copies = {r.message_key: r.copies for r in ingest.dedup_view(ingest.first_arrivals(spark, out)).collect()}
    assert copies == {"<a@a.test>": 4, "<b@a.test>": 1, "<c@a.test>": 2}
    assert [tuple(r) for r in ingest.daily_volume_view(ingest.new_messages(spark, out)).collect()] \
        == [(datetime.date(2001, 5, 14), 3)]
    senders = {r.from_email: r.messages for r in ingest.sender_counts_view(ingest.new_messages(spark, out)).collect()}
    assert senders == {"amy@a.test": 2, "zed@c.test": 1}


def test_only_records_without_a_message_give_empty_views(spark, tmp_path):
    land(spark, f"{tmp_path}/landing", "1", [(1, None, 1)])
    run(spark, str(tmp_path))
    assert ingest.first_arrivals(spark, f"{tmp_path}/out").count() == 0


def test_arrival_order_keeps_repeated_rows_and_missing_times(spark):
    rows = [(5, "f", "late", at(9)), (6, "f", "early", at(1)), (5, "f", "late", at(9)), (2, "f", "no time", None),
            (None, "f", "no number", at(9))]
    got = ingest.in_arrival_order(spark.createDataFrame(rows, COLUMNS)).select("src_seq", "message").collect()
    assert sorted(map(tuple, got)) == [(1, "no time"), (2, "early"), (3, "no number"), (4, "late"), (4, "late")]

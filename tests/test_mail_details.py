"""Details of mail that real archives hold: line ends, odd dates, groups, broken encodings.  All texts are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mailframe.functions import addresses, dates, headers, mime, names
from mailframe.operators import reports


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t")).alias("x")).first().x


def test_lines_may_end_in_crlf(spark):
    text = "Subject: hi\r\nTo: a@x.test,\r\n b@x.test\r\n\r\nbody\r\n"

    def parts(t):
        block = headers.header_block(t)
        return F.array(headers.header_value(block, "subject"), headers.header_value(block, "to"), headers.raw_body(t, block))
    assert one(spark, text, parts) == ["hi", "a@x.test,\r\n b@x.test", "body\r\n"]


def test_only_line_feeds_start_headers(spark):
    assert one(spark, "Subject: a\u2028To: b\n\n", lambda t: headers.header_value(headers.header_block(t), "To")) == ""


@pytest.mark.parametrize("text, want", [
    ("14 Junk 2001 10:00", None), ("14 Maybe 2001 10:00", None), ("14 Jun 2001 10:00", datetime(2001, 6, 14, 10)),
    ("Thu, 14 Jun 2001 10:00:01 EST5EDT", datetime(2001, 6, 14, 10, 0, 1)), ("14 Jun 2001 10:00 -0500 (CDT)", datetime(2001, 6, 14, 15))])
def test_dates(spark, text, want):
    assert one(spark, text, lambda t: F.date_format(dates.parse_rfc2822_utc(t), "yyyy-MM-dd HH:mm:ss")) == (want and str(want))


def test_groups_count_their_members_only(spark):
    got = one(spark, '"My Team": a@x.test, B <b@x.test>;', addresses.parse_address_list)
    assert [(x.raw_name, x.email) for x in got] == [("", "a@x.test"), ("B", "b@x.test")]


@pytest.mark.parametrize("encoding, body, want", [
    ("base64", "abcde", ""), ("base64", "just plain text", ""), ("base64", "aGVs\nbG8=\n", "hello"),
    ("quoted-printable", "5 € caf=C3=A9 é=\n!", "5 € café é!")])
def test_transfer_encodings(encoding, body, want):
    assert mime.extract_body("text/plain; charset=utf-8", encoding, body) == want


def test_terms_are_found_where_they_stand(spark):
    assert one(spark, "İİİ Contract", lambda t: reports.term_position(t, "contract")) == 5
    assert one(spark, "none", lambda t: reports.term_position(t, "contract")) == 0


@pytest.mark.parametrize("text, day", [
    ("Mon, 14 May 2001 10:00:00 +0000 (a (b (c)))", 14), ("monday 14 May 2001 10:00 GMT", 14), ("Foo, 14 May 2001 10:00:00 +0000", None),
    ("Junk 14 May 2001 10:00:00 +0000", None), ("14 May 2001 10:00:00 +0000 (open", None), ("SUN,14 May 2001 10:00:00", 14)])
def test_dates_take_only_day_names_and_whole_comments(spark, text, day):
    sent = spark.createDataFrame([(text,)], "d string").select(dates.parse_rfc2822_utc(F.col("d")).alias("t")).first().t
    assert (sent and sent.day) == day


def test_escaped_bytes_are_read_with_the_text_around_them():
    """Made-up bodies in Japanese charsets, whose characters may hold plain ASCII bytes."""
    assert mime.extract_body("text/plain; charset=shift_jis", "quoted-printable", "x =83A y") == "x ア y"
    assert mime.extract_body("text/plain; charset=iso-2022-jp", "quoted-printable", "=1B$B%\"=1B(B end") == "ア end"
    assert mime.extract_body("text/plain; charset=utf-8", "quoted-printable", "caf=C3=A9 ü=3D") == "café ü="


def test_text_between_encoded_words_stays_as_it_is():
    assert names._decode_one(r"A =?utf-8?q?B=C3=A9?=") == r"A Bé"
    assert names._decode_one(r"=?utf-8?q?a\b?= Ж\x") == r"a\b Ж\x"

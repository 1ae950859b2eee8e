"""Header, date, address and body parsing against hand-derived cases and the standard library."""

import datetime
import email
import email.utils
from email import policy

import pytest

from mailframe.operators import messages as Mo
from mailframe.sources.tables import read_table

UTC = datetime.timezone.utc


def raw(spark, messages):
    """A raw export of the given message texts; all texts in this module are made up for the tests."""
    data = [(i + 1, f"box/inbox/{i}.", m, datetime.datetime(2001, 1, 1, tzinfo=UTC)) for i, m in enumerate(messages)]
    return spark.createDataFrame(data, "src_seq long, file string, message string, loaded_at timestamp")


DATES = [
    ("Mon, 14 May 2001 16:39:00 -0700 (PDT)", datetime.datetime(2001, 5, 14, 23, 39)),
    ("14 May 01 16:39 EST", datetime.datetime(2001, 5, 14, 21, 39)),
    ("14 May 2001 16:39:00 -0000", datetime.datetime(2001, 5, 14, 16, 39)),
    ("14 May 2001 16:39:00 XYZ", datetime.datetime(2001, 5, 14, 16, 39)),
    ("1 Jan 0001 00:00:00 -0800", datetime.datetime(2001, 1, 1, 8, 0)),
    ("31 Dec 99 23:00:00 +0100", datetime.datetime(1999, 12, 31, 22, 0)),
    ("31 Feb 2001 00:00:00 +0000", None),
    ("2001-05-14T16:39:00Z", None),
    ("unknown", None),
]


def test_dates(spark):
    msgs = [f"Date: {d}\nFrom: a@b.test\n\nbody" for d, _ in DATES] + ["From: a@b.test\n\nno date"]
    got = {r.src_seq: r.sent_utc for r in Mo.sent_utc(raw(spark, msgs)).collect()}
    for i, (_, want) in enumerate(DATES):
        assert got[i + 1] == want, DATES[i][0]
    assert got[len(DATES) + 1] is None


def test_headers_folding_case_and_first_wins(spark):
    msg = ("message-id:  <A@x>  \nFROM: a@b.test\nTo: c@d.test,\n\te@f.test\nSubject: one\n"
           "Subject: two\nnot a header line\nX-cc: ignored\n\nbody")
    r = Mo.message_headers(raw(spark, [msg])).collect()[0]
    assert r.message_id == "<A@x>"
    assert r.from_hdr == "a@b.test"
    assert r.to_hdr == "c@d.test,\n\te@f.test"
    assert r.subject == "one"
    assert r.x_cc == ""
    assert r.cc_hdr == ""


def test_addresses(spark):
    msg = ("From: Jane_Doe+ops@A.Test\nTo: j@a.test (Jane), Doe, Jane <j2@a.test>; amy@a.test,\n"
           "Cc: undisclosed-recipients:;\nBcc: \"Roy, Max\" <MR@a.test>\n\nx")
    rows = Mo.address_mentions(raw(spark, [msg])).orderBy("role", "pos").collect()
    got = [(r.role, r.pos, r.email, r.name) for r in rows]
    assert got == [
        ("bcc", 0, "mr@a.test", "Max Roy"),
        ("from", 0, "jane_doe+ops@a.test", "Jane Doe Ops"),
        ("to", 0, "j@a.test", "Jane"),
        ("to", 1, "doe", None),
        ("to", 2, "j2@a.test", "Jane"),
        ("to", 3, "amy@a.test", "Amy"),
    ]


def test_sender_falls_back_to_x_from(spark):
    msgs = ["From: x1@a.test\nX-From: Roy, Max\n\nb", "From: mroy@a.test\nX-From: Roy, Max\n\nb",
            "Subject: none\n\nb"]
    got = {r.src_seq: (r.from_email, r.from_name) for r in Mo.senders(raw(spark, msgs)).collect()}
    assert got == {1: ("x1@a.test", "Max Roy"), 2: ("mroy@a.test", "Mroy"), 3: (None, None)}


BODIES = [
    ("Content-Transfer-Encoding: base64\n\naGk=\n", "hi"),
    ('Content-Type: multipart/alternative; boundary="b"\n\n--b\nContent-Type: text/html\n\n<p>x</p>\n'
     "--b\nContent-Type: text/plain\n\nplain text\n--b--\n", "plain text"),
    ('Content-Type: multipart/mixed; boundary="b"\n\n--b\nContent-Type: text/plain\n'
     'Content-Disposition: attachment; filename="a.txt"\n\nattached\n--b\nContent-Type: text/plain\n\n'
     "inline\n--b--\n", "inline"),
    ('Content-Type: multipart/alternative; boundary="b"\n\n--b\nContent-Type: text/html\n\n<b>only</b>\n--b--\n',
     "<b>only</b>"),
    ('Content-Type: multipart/mixed; boundary="b"\n\n--b\nContent-Type: application/pdf\n'
     "Content-Disposition: attachment\n\nxx\n--b--\n", ""),
    ("Content-Type: text/plain; charset=iso-8859-1\nContent-Transfer-Encoding: quoted-printable\n\ncaf=E9",
     "café"),
    ("no headers at all\njust text", "no headers at all\njust text"),
    ("Subject: literal\n\ndéjà vu\n", "déjà vu\n"),
    ("", ""),
]


def test_bodies(spark):
    got = {r.src_seq: r.body for r in Mo.message_bodies(raw(spark, [m for m, _ in BODIES])).collect()}
    for i, (_, want) in enumerate(BODIES):
        assert got[i + 1] == want, i


def test_message_key_and_fingerprint(spark):
    msgs = ["Message-ID: <1@a.test>\n\nx", "Subject: s\n\nsame", "Subject: t\n\nsame", "Subject: e\n\n"]
    df = raw(spark, msgs)
    keys = {r.src_seq: r.message_key for r in Mo.message_keys(df).collect()}
    import hashlib
    assert keys[1] == "<1@a.test>"
    assert keys[2] == keys[3] == hashlib.sha256(b"same").hexdigest()
    assert keys[4] == hashlib.sha256(b"").hexdigest()
    dedup = {r.message_key: (r.first_seq, r.copies, r.distinct_bodies)
             for r in Mo.messages_deduplicated(df).collect()}
    assert dedup[keys[2]] == (2, 2, 1)


def _expected_body(msg):
    from mailframe.functions.mime import _is_attachment, _part_text
    if not msg.is_multipart():
        return _part_text(msg)
    for part in msg.walk():
        if not part.is_multipart() and not _is_attachment(part) and part.get_content_type() == "text/plain":
            return _part_text(part)
    for part in msg.walk():
        if not part.is_multipart() and not _is_attachment(part):
            return _part_text(part)
    return ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_differential_against_standard_library(spark, data_dir, scale):
    """Native parsing agrees with Python's email package on every record of the archive."""
    df = read_table(spark, str(data_dir / scale), "mail_raw")
    records = {r.src_seq: r.message for r in df.collect() if r.message is not None}
    heads = {r.src_seq: r for r in Mo.message_headers(df).collect()}
    sent = {r.src_seq: r.sent_utc for r in Mo.sent_utc(df).collect()}
    bodies = {r.src_seq: r.body for r in Mo.message_bodies(df).collect()}
    mentions = {}
    for r in Mo.address_mentions(df).collect():
        mentions.setdefault((r.src_seq, r.role), []).append((r.pos, r.email))
    for seq, text in records.items():
        msg = email.message_from_string(text, policy=policy.compat32)
        assert heads[seq].subject == (msg.get("Subject", "") or ""), seq
        assert heads[seq].message_id == (msg.get("Message-ID", "") or "").rstrip(), seq
        date = msg.get("Date", "")
        want = None
        if date:
            try:
                dt = email.utils.parsedate_to_datetime(date)
                if dt.tzinfo is None:
                    dt = dt.replace(tzinfo=UTC)
                want = dt.astimezone(UTC).replace(tzinfo=None)
            except (TypeError, ValueError):
                want = None
        assert sent[seq] == want, (seq, date)
        assert bodies[seq] == _expected_body(msg), seq
        for role, name in [("from", "From"), ("to", "To"), ("cc", "Cc"), ("bcc", "Bcc")]:
            value = msg.get(name, "") or ""
            want_addrs = [a.strip().lower() for _, a in email.utils.getaddresses([value], strict=False)
                          if a.strip()] if value else []
            got = [e for _, e in sorted(mentions.get((seq, role), []))]
            assert got == want_addrs, (seq, role, value)

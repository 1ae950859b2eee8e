"""Repair, erasure, search, reconciliation and attachments, on rows made up for these tests and on stored tables."""

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailframe import jobs
from mailframe.operators import reconcile, search
from mailframe.operators import messages as Mo
from mailframe.sources.tables import DOMAINS, EMAILS, PERSONS, RECIPIENTS, stored_warehouse


def counts(df):
    return {r["table"]: tuple(r)[1:] for r in df.collect()}


def small_warehouse(spark):
    """Made-up tables that break every rule a repair mends, and name one person's address in texts."""
    def email(i, mid, person, domain, subject="s", body="b"):
        sha = None if body is None else hashlib.sha256(body.encode()).hexdigest()
        return (i, mid, person, domain, None, 2001, 5, None, None, subject, body, sha, "", "", None, False, None)
    emails = [email(1, "<a>", 1, 1), email(2, "<a>", 9, 1), email(3, "<A>", 2, 7, "To Ann@X.test", "ann@x.test. (ann@x.test) joann@x.test ann@x.test.org ann@x.tests"),
              email(4, "<d>", 3, None, None, None), email(5, "<e>", 4, 2, "s", "mail:ANN@x.test,b.ann@x.test ann@x.test")]
    persons = [(1, None, "ann@x.test"), (2, "Bob", "bob@x.test"), (3, "Ann <ann@x.test>", "ann@x.test"), (4, "Ann Lee", "ann@x.test"), (5, "", "eve@y.test")]
    recipients = [(1, 2, 1, "TO"), (1, 2, None, "to"), (2, 2, 2, "to"), (1, 3, 1, None), (1, 1, 9, None), (3, 2, 1, "fwd"), (8, 2, 1, "to"), (3, 8, 1, "cc"), (5, 5, 2, "bcc")]
    return {"emails": spark.createDataFrame(emails, EMAILS), "persons": spark.createDataFrame(persons, PERSONS),
            "domains": spark.createDataFrame([(1, "x.test"), (2, "y.test"), (3, "y.test")], DOMAINS), "email_recipients": spark.createDataFrame(recipients, RECIPIENTS)}


@pytest.mark.parametrize("query, k", [("contract", 50), ("The MEETING café the", 20), ("is2 a", 7), ("no-such-word", 5), ("", 5)])
def test_search_ranks_like_a_scan_of_all_messages(spark, data_dir, tmp_path_factory, query, k):
    emails = stored_warehouse(spark, str(data_dir / "odd"))["emails"]
    root = tmp_path_factory.getbasetemp() / "index"
    if not root.exists():
        search.write_index(emails, str(root))
    held = {r.email_id: Counter(w.lower() for w in re.findall(r"[^\W_]+", f"{r.subject or ''}\n{r.body or ''}")) for r in emails.collect()}
    n, average = len(held), sum(sum(c.values()) for c in held.values()) / len(held)
    want = {}
    for w in set(re.findall(r"[^\W_]+", query.lower())):
        df = sum(1 for c in held.values() if w in c)
        for i, c in held.items():
            if w in c:
                part = math.log(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / average))
                want[i] = want.get(i, 0) + part
    best = sorted(want.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]
    got = [(r.email_id, r.score) for r in search.search(spark, str(root), query, k).collect()]
    assert [i for i, _ in got] == [i for i, _ in best] and all(abs(a[1] - b[1]) < 1e-9 for a, b in zip(got, best))


def test_word_counts_inside_a_row(spark):
    df = spark.createDataFrame([(1, "b a b", "A-b"), (2, None, None), (3, "_", "")], "i int, s string, t string")
    got = {r.i: [tuple(x) for x in r.c or []] for r in df.select("i", search.word_counts(search.text_words(F.col("s"), F.col("t"))).alias("c")).collect()}
    assert got == {1: [("a", 2), ("b", 3)], 2: [], 3: []}


def test_reconciliation_has_every_status(spark):
    def raw(mid, subject, body, date="Mon, 14 May 2001 16:39:00 +0000"):
        return f"Message-ID: {mid}\nSubject: {subject}\nDate: {date}\n\n{body}"
    export = [(10, None, raw("<a>", "s", "same"), None), (11, None, raw("<a>", "later copy", "x"), None), (12, None, raw("<b>", "new", ""), None),
              (13, None, raw("<c>", "other", "body"), None), (14, None, None, None), (15, None, raw("<e>", "", "", "none"), None)]
    stored = [(1, "<a>", "s", "same", "2001-05-14 16:39:00"), (2, "<a>", "t", "", None), (3, "<c>", "subject", "body ", "2001-05-14 16:39:00"),
              (4, "<A>", "s", "same", None), (5, "<e>", None, None, None)]
    emails = spark.createDataFrame(stored, "email_id long, message_id string, subject string, body string, sent_utc string").withColumn("sent_utc", F.to_timestamp("sent_utc"))
    got = {tuple(r) for r in reconcile.reconcile(spark.createDataFrame(export, "src_seq long, file string, message string, loaded_at timestamp"), emails).collect()}
    assert got == {("<a>", 10, 1, "equal", False, False, False), ("<b>", 12, None, "missing", None, None, None),
                   ("<c>", 13, 3, "changed", True, False, True), ("<A>", None, 4, "extra", None, None, None), ("<e>", 15, 5, "equal", False, False, False)}


NESTED = """From: a@x.test
Content-Type: multipart/mixed; boundary="out er"

preamble
--out er
Content-Type: multipart/alternative; boundary=in

--in

plain text
--in
content-disposition: ATTACHMENT; filename="=?utf-8?B?w6kudHh0?="
Content-Transfer-Encoding: Base64

aGVs
bG8=
--in--
--out er
Content-Type: Text/HTML; name="page.html"
Content-Disposition: attachment

two
lines

--out er
Content-Disposition: attachment; filename*=utf-8''a%20b.eml
Content-Type: message/rfc822

Content-Type: multipart/mixed; boundary=deep

--deep
Content-Disposition: attachment; filename=inner.txt

inner
--deep--
--out er
Content-Disposition: attachment
Content-Transfer-Encoding: quoted-printable

caf=C3=A9=
!
--out er
Content-Disposition: attachment; filename=bad
Content-Transfer-Encoding: base64

@@@
--out er
Content-Disposition: inline; filename=shown.txt

shown
--out er--
--out er
Content-Disposition: attachment

after the end"""


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
def test_attachments_at_every_depth(spark, ends):
    """A made-up message with nested, encoded, attached and broken parts."""
    inner = "Content-Type: multipart/mixed; boundary=deep\n\n--deep\nContent-Disposition: attachment; filename=inner.txt\n\ninner\n--deep--"
    want = [("é.txt", "text/plain", "hello"), ("page.html", "text/html", "two\nlines\n"), ("a b.eml", "message/rfc822", inner), (None, "text/plain", "café!"), ("bad", "text/plain", None)]
    want = [(1, pos, name, kind, None if text is None else text.replace("\n", ends).encode()) for pos, (name, kind, text) in enumerate(want)]
    single = "Content-Disposition: attachment\nContent-Type: text/plain\n\nmultipart/"
    raw = spark.createDataFrame([(1, NESTED.replace("\n", ends)), (2, single), (3, None), (4, "")], "src_seq long, message string")
    got = sorted(map(tuple, Mo.attachment_inventory(raw).collect()))
    assert got == [(i, pos, name, kind, None if data is None else len(data), None if data is None else hashlib.sha256(data).hexdigest()) for i, pos, name, kind, data in want]


def test_search_job_answers_from_stored_messages(spark, data_dir):
    rows = jobs.message_search(spark, str(data_dir / "sf0.001"), "the", 5).collect()
    assert len(rows) == 5 and [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)

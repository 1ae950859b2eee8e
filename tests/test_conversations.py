"""Own text, threads, exports, mailboxes, topics and pseudonyms, on rows made up for these tests and on stored tables."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mailframe import jobs
from mailframe.functions.quoting import authored_text
from mailframe.operators import conversations, graph, trends
from mailframe.plans import pseudonyms
from mailframe.sources.tables import EMAILS, RECIPIENTS, stored_warehouse


def email(i, subject="s", body="b", sender=None, mid="", answers="", refs="", sent=None):
    return (i, mid or f"<{i}>", sender, None, sent, None, None, None, None, subject, body, None, answers, refs, "box/a", False, None)


@pytest.mark.parametrize("body, own, quoted", [
    ("Hello\n> old\n\t >older\nBye ", "Hello\nBye", True),
    ("Hi\n  ----- Original Message -----\nFrom: x\nnot mine", "Hi", True),
    ("Hi\n---- - FORWARDED by Ann\nx", "Hi", True),
    ("-- Original message\nall of it", "", True),
    ("- Original Message\n--\nAnn", "- Original Message\n--\nAnn", False),
    ("the original message\n-- see forwarded by Ann", "the original message\n-- see forwarded by Ann", False),
    (" \n a > b \r\n", "a > b", False), ("", "", False), (" " * 200_000 + "x" + " " * 200_000 + "y", "x" + " " * 200_000 + "y", False),
    ("> a", "", True)])
def test_only_the_authors_own_lines_stay(spark, body, own, quoted):
    text = authored_text(F.col("body"))
    row = spark.createDataFrame([(body,)], "body string").select(text.alias("a")).select("a.*").withColumnRenamed("authored", "body")
    assert tuple(row.first()) == (own, quoted)
    assert row.select(text["authored"]).first()[0] == own


def test_thread_summary_adds_up(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        w = stored_warehouse(spark, str(data_dir / scale))
        mail, to = w["emails"].select("email_id", "from_person_id", "sent_utc").collect(), w["email_recipients"].collect()
        thread = {r.email_id: r.thread_id for r in graph.reply_threads(w["emails"]).collect()}
        people, sent, n = defaultdict(set), defaultdict(list), Counter(thread[r.email_id] for r in mail)
        for r in mail:
            people[thread[r.email_id]] |= {r.from_person_id}
            sent[thread[r.email_id]] += [r.sent_utc] if r.sent_utc else []
        for r in to:
            if r.email_id in thread:
                people[thread[r.email_id]].add(r.person_id)
        want = {t: (n[t], len(people[t] - {None}), min(sent[t], default=None), max(sent[t], default=None)) for t in n}
        assert {r.thread_id: tuple(r)[1:] for r in conversations.thread_summary(w["emails"], w["email_recipients"]).collect()} == want


def test_export_holds_whole_threads_in_order(spark, data_dir, tmp_path):
    w = stored_warehouse(spark, str(data_dir / "sf0.01"))
    terms = ["CONTRACT", "price%"]
    rows = conversations.export_conversations(spark, w, terms, str(tmp_path / "a")).collect()
    thread = {r.email_id: r.thread_id for r in graph.reply_threads(w["emails"]).collect()}
    mail = {r.email_id: r for r in w["emails"].collect()}
    hits = {i for i, r in mail.items() if any(t.lower() in (x or "").lower() for t in terms for x in (r.subject, r.body))}
    chosen = [i for i in mail if thread[i] in {thread[h] for h in hits}]
    chosen.sort(key=lambda i: (thread[i], mail[i].sent_utc is not None, mail[i].sent_utc, i) if mail[i].sent_utc else (thread[i], False, i))
    assert [tuple(r) for r in sorted(rows)] == [(n, i, thread[i], mail[i].sent_utc, i in hits) for n, i in enumerate(chosen, 1)]
    address = {r.person_id: r.email for r in w["persons"].collect()}
    to = defaultdict(set)
    for r in w["email_recipients"].collect():
        to[r.email_id] |= {address[r.person_id]} if r.person_id in address else set()
    for r in spark.read.parquet(str(tmp_path / "a/messages")).collect():
        assert (r.body, r.sender, r.recipients) == (mail[r.email_id].body, address.get(mail[r.email_id].from_person_id), sorted(to[r.email_id]))
    assert conversations.export_conversations(spark, w, [], str(tmp_path / "b")).count() == 0


def test_a_reply_follows_the_last_message_its_sender_received(spark):
    day = "2001-05-{} 10:00:00".format
    rows = [email(1, "Plan", sender=1, sent=day("01")), email(2, "FW: plan", sender=1, sent=day("03")), email(3, "plan", sender=1, sent=day("03")),
            email(4, "plan", sender=1, sent=day("04")), email(5, "Re: plan", sender=7, sent=day("04")), email(6, "RE: re: Plan", sender=8, sent=day("09")),
            email(7, "re: plan", sender=7), email(8, "re: ", sender=7, sent=day("09")), email(9, "re: plan", sender=7, refs="<1>", sent=day("09")),
            email(10, "re: plan", sent=day("09"))]
    mail = spark.createDataFrame([(r[0], *r[1:]) for r in rows], EMAILS.simpleString()[7:-1].replace("sent_utc:timestamp", "sent_utc:string"))
    mail = mail.withColumn("sent_utc", F.to_timestamp("sent_utc"))
    to = spark.createDataFrame([(i, 7, None, None) for i in (1, 2, 3, 3, 4)] + [(1, 8, None, "cc"), (99, 8, None, "to")], RECIPIENTS)
    got = {r.email_id: r.parent_email_id for r in conversations.inferred_replies(mail, to).collect()}
    assert got == {5: 2, 6: 1, 7: None, 8: None, 10: None}


def test_a_pseudonymised_archive_names_no_stored_address(spark, data_dir):
    shared = jobs.archive_pseudonymisation(spark, str(data_dir / "sf0.001")).collect()
    left = [a for r in shared for x in (r.subject, r.body) for a in re.findall(r"\w[\w.%+-]*@\w[\w.-]*\w", x or "")]
    assert sum(r.replaced for r in shared) > 0 and all(a.endswith("@removed.invalid") for a in left)


def test_topics_tell_two_themes_apart(spark):
    themes = ["gas pipeline storage pressure compressor volume", "football tickets stadium dinner friday weekend"]
    rows = [email(i, themes[i % 2].split()[i % 5], " ".join(themes[i % 2].split()[j] for j in (i % 6, (i + 1) % 6, (i + 3) % 6)) + "\n> " + themes[1 - i % 2]) for i in range(80)]
    found = trends.message_topics(spark.createDataFrame([*rows, email(80, "", None)], EMAILS), k=2)
    topic = {r.email_id: r.topic for r in found.messages.collect()}
    assert len(topic) == 81 and topic.pop(80) is None
    right = sum(topic[i] == topic[0] for i in range(0, 80, 2)) + sum(topic[i] != topic[0] for i in range(1, 80, 2))
    assert right >= 76
    assert trends.message_topics(spark.createDataFrame([], EMAILS)).messages.count() == 0

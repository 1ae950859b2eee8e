"""Graph, similarity, sketch and classifier jobs against brute-force versions on small built rows."""

import datetime
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailframe import jobs
from mailframe.operators import classify, graph, reports, similarity, sketches
from mailframe.plans import analysis
from mailframe.sources.tables import read_table, stored_warehouse

UTC = datetime.timezone.utc
EMAILS = ("email_id long, message_id string, from_person_id long, from_domain_id long, sent_utc timestamp, "
          "year int, month int, day int, hour int, subject string, body string, body_sha256 string, "
          "in_reply_to string, msg_references string, folder string, is_auto boolean, is_internal boolean")


def emails_df(spark, rows):
    """Made-up stored messages from rows of (email_id, message_id, in_reply_to, references, body)."""
    import hashlib
    data = []
    for eid, mid, irt, refs, body in rows:
        sha = None if body is None else hashlib.sha256(body.encode()).hexdigest()
        data.append((eid, mid, 1, 1, datetime.datetime(2001, 1, eid % 28 + 1, tzinfo=UTC), 2001, 1, eid % 28 + 1,
                     0, "s", body, sha, irt, refs, None, False, None))
    return spark.createDataFrame(data, EMAILS)


def test_threads_and_depth(spark):
    rows = [
        (1, "<a>", "", "", "x"), (2, "<b>", " <a> ", "<a>", "x"), (3, "<c>", "<b>", "<a> <b>", "x"),
        (4, "<d>", "", "<c>", "x"), (5, "<e>", "<zz>", "", "x"), (6, "<f>", "<g>", "", "x"),
        (7, "<g>", "<f>", "", "x"), (8, "<h>", "<h>", "", "x"), (9, "<b>", "", "", "x"),
    ]
    e = emails_df(spark, rows)
    threads = {r.email_id: (r.thread_id, r.thread_size) for r in graph.reply_threads(e).collect()}
    assert threads[1] == threads[2] == threads[3] == threads[4] == threads[9] == (1, 5)
    assert threads[5] == (5, 1) and threads[8] == (8, 1)
    assert threads[6] == threads[7] == (6, 2)
    depth = {r.email_id: (r.depth, r.root_email_id) for r in graph.thread_depth(e).collect()}
    assert depth[1] == (0, 1) and depth[2] == (1, 1) and depth[3] == (2, 1)
    assert depth[4] == (0, 4) and depth[5] == (0, 5) and depth[8] == (0, 8)
    assert depth[6] == (None, None) and depth[7] == (None, None)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]
    edges = [(a, b) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp_min = {}
    for n in nodes:
        comp_min.setdefault(find(n), []).append(n)
    want = {n: min(comp_min[find(n)]) for n in nodes}
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    edges = jobs.correspondence_edges(spark, folder).collect()
    got = {r.person_id: r.rank for r in jobs.person_pagerank(spark, folder).collect()}
    ids = sorted({e.src for e in edges} | {e.dst for e in edges})
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e.src], idx[e.dst]] += e.messages
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in idx.items():
        assert abs(got[v] - r[i]) <= 1e-6 * r[i]


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    base = [rnd.choice(vocab) for _ in range(200)]
    bodies = []
    for k in range(12):
        words = list(base) if k < 6 else [rnd.choice(vocab) for _ in range(200)]
        for _ in range(k % 6):
            words[rnd.randrange(len(words))] = rnd.choice(vocab)
        bodies.append(" ".join(words))
    bodies += [bodies[0], "too short", None]
    rows = [(i + 1, f"<{i}>", "", "", b) for i, b in enumerate(bodies)]
    e = emails_df(spark, rows)
    got = {(r.email_a, r.email_b): r.jaccard for r in similarity.near_duplicate_bodies(e).collect()}

    def shingles(b):
        w = re.findall(r"[^\W_]+", b.lower())
        return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}
    want = {}
    for (i, a), (j, b) in itertools.combinations([(i + 1, x) for i, x in enumerate(bodies) if x], 2):
        sa, sb = shingles(a), shingles(b)
        if not sa or not sb or a == b:
            continue
        jac = len(sa & sb) / len(sa | sb)
        if jac >= 0.8:
            want[(i, j)] = jac
    assert want, "the built rows must contain near duplicates"
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_sketches_within_bounds(spark, data_dir):
    w = stored_warehouse(spark, str(data_dir / "sf0.1"))
    e, r = w["emails"], w["email_recipients"]
    est = {x.from_person_id: x.estimate for x in sketches.approx_distinct_correspondents(e, r).collect()}
    exact = {}
    rec = {}
    for x in r.select("email_id", "person_id").collect():
        rec.setdefault(x.email_id, set()).add(x.person_id)
    for x in e.select("email_id", "from_person_id").collect():
        if x.from_person_id is not None:
            exact.setdefault(x.from_person_id, set()).update(p for p in rec.get(x.email_id, set()) if p is not None)
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - len(v)) <= 0.1 * len(v)
    lengths = sorted(len(x.body) for x in e.select("body").collect() if x.body is not None)
    for x in sketches.approx_body_length_quantiles(e).collect():
        frac = sum(1 for v in lengths if v <= x.length_estimate) / len(lengths)
        assert x.q - 0.01 <= frac <= x.q + 0.01
    senders = [x.from_person_id for x in e.select("from_person_id").collect() if x.from_person_id is not None]
    n = len(senders)
    counts = {s: senders.count(s) for s in set(senders)}
    hh = {x.from_person_id: x.estimate for x in sketches.heavy_hitter_senders(e).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(hh)
    assert all(counts[s] >= 0.005 * n and abs(hh[s] - counts[s]) <= 0.001 * n for s in hh)


def test_monthly_sample_is_reproducible_and_sized(spark, data_dir):
    e = stored_warehouse(spark, str(data_dir / "sf0.1"))["emails"]
    a = sorted(r.email_id for r in reports.monthly_message_sample(e, 0.1, 5).collect())
    b = sorted(r.email_id for r in reports.monthly_message_sample(e.repartition(3), 0.1, 5).collect())
    assert a == b
    per_month = {}
    for r in e.filter("sent_utc is not null").selectExpr("year(sent_utc) y", "month(sent_utc) m").collect():
        per_month[(r.y, r.m)] = per_month.get((r.y, r.m), 0) + 1
    got = {}
    for r in reports.monthly_message_sample(e, 0.1, 5).collect():
        got[(r.year, r.month)] = got.get((r.year, r.month), 0) + 1
    for k, m in per_month.items():
        assert abs(got.get(k, 0) - 0.1 * m) <= 4 * (m * 0.1) ** 0.5 + 2


def test_classifier_cross_validated_quality(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    run = classify.train_and_score(read_table(spark, folder, "mail_raw"), read_table(spark, folder, "mail_labels"))
    cv = run.cross_validated.first()
    assert cv.balanced_accuracy >= 0.8
    scores = run.scores.collect()
    assert all(0.0 <= s.score <= 1.0 and s.is_auto_pred == (s.score >= 0.5) for s in scores)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_threads_and_depth_match_brute_force(spark, data_dir, scale):
    folder = str(data_dir / scale)
    e = stored_warehouse(spark, folder)["emails"]
    rows = e.select("email_id", "message_id", "in_reply_to", "msg_references").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.message_id.strip(), []).append(r.email_id)
    parent = {r.email_id: r.email_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in rows:
        tokens = ([r.in_reply_to.strip()] if r.in_reply_to.strip() else []) + (r.msg_references or "").split()
        for t in tokens:
            for other in by_id.get(t, []):
                a, b = find(r.email_id), find(other)
                parent[max(a, b)] = min(a, b)
    comps = {}
    for r in rows:
        comps.setdefault(find(r.email_id), []).append(r.email_id)
    got = {r.email_id: (r.thread_id, r.thread_size) for r in jobs.reply_threads(spark, folder).collect()}
    for members in comps.values():
        for m in members:
            assert got[m] == (min(members), len(members))
    first = {k: min(v) for k, v in by_id.items()}
    par = {}
    for r in rows:
        t = r.in_reply_to.strip()
        p = first.get(t) if t else None
        par[r.email_id] = p if p is not None and p != r.email_id else None
    depth = {r.email_id: (r.depth, r.root_email_id) for r in jobs.thread_depth(spark, folder).collect()}
    for eid in par:
        seen, cur, steps = set(), eid, 0
        while par[cur] is not None and cur not in seen:
            seen.add(cur)
            cur = par[cur]
            steps += 1
        want = (None, None) if par[cur] is not None else (steps, cur)
        assert depth[eid] == want, eid


def test_rejected_records_are_stored_with_their_reasons(spark, tmp_path):
    """Made-up records, one for each reason and one that passes."""
    rows = [(1, "a/1", None), (2, "a/2", " \n "), (3, "a/3", "just text\n\nmore"), (4, "a/4", "From: a@x.test\n\nhi"),
            (5, "a/5", "Date: Mon, 14 May 2001 16:39:00 -0700\n\nhi"),
            (6, "a/6", "Date: Mon, 14 May 2001 16:39:00 -0700\nFrom: a@x.test\n\nhi")]
    raw = spark.createDataFrame(rows, "src_seq long, file string, message string").withColumn("loaded_at", F.lit("2001-06-01").cast("timestamp"))
    raw.write.parquet(str(tmp_path / "mail_raw.parquet"))
    want = {1: "null_message", 2: "empty_message", 3: "no_headers", 4: "no_date", 5: "no_sender"}
    assert {r.src_seq: r.reason for r in jobs.raw_record_validation(spark, str(tmp_path)).collect()} == want
    assert {r.reason: r["count"] for r in jobs.raw_record_quarantine(spark, str(tmp_path)).collect()} == dict.fromkeys(want.values(), 1)


def test_sanity_runs_share_one_table(spark, data_dir, tmp_path):
    for _ in range(2):
        figures = jobs.sanity_check_run(spark, str(data_dir / "sf0.001"), str(tmp_path / "figures"))
        assert figures.count() == 10
    stored = spark.read.parquet(str(tmp_path / "figures"))
    assert stored.count() == 20 and stored.select("run_at").distinct().count() == 2


def test_daily_senders_are_estimated_within_a_twentieth(spark, data_dir):
    e = stored_warehouse(spark, str(data_dir / "sf0.01"))["emails"]
    senders = {}
    for row in e.where("sent_utc is not null").select(F.to_date("sent_utc").alias("day"), "from_person_id").collect():
        senders.setdefault(row.day, set()).add(row.from_person_id)
    got = {row.day: row.estimate for row in sketches.approx_daily_distinct_senders(e).collect()}
    assert set(got) == set(senders)
    assert all(abs(got[d] - len(s - {None})) <= max(1, 0.05 * len(s)) for d, s in senders.items())


def test_a_report_run_holds_the_three_reports(spark):
    """Two made-up messages, one of which mentions the term."""
    day = datetime.datetime(2001, 5, 1, 9, tzinfo=UTC)
    rows = [(i, f"<{i}>", 1, None, day, None, None, None, None, subject, "text", None, "", "", None, False, None) for i, subject in ((1, "A Contract"), (2, "lunch"))]
    w = {"emails": spark.createDataFrame(rows, EMAILS), "persons": spark.createDataFrame([(1, "Ann", "ann@x.test")], "person_id long, display_name string, email string")}
    got = {(r.report, r.item, r.n, r.detail) for r in analysis.report_run(w).collect()}
    assert got == {("daily_volume", "2001-05-01", 2, None), ("top_senders", "Ann", 2, None), ("keyword_hits", "1", None, "A Contract | text")}

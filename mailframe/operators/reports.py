"""Reports over a stored warehouse (emails, persons, domains, email_recipients).

All are declarative DataFrame plans: filters and column selections reach
the Parquet scan, aggregations run partial-then-final, and top-k reports
end in ``TakeOrderedAndProject`` rather than a global sort.
"""

from __future__ import annotations

import re

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions import names as N

RECIPIENT_TYPES = ["to", "cc", "bcc"]


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def term_matches(subject: Column, body: Column, term: str) -> Column:
    """Case-insensitive (every script) literal containment in subject or body."""
    t = F.lower(F.lit(term))
    return F.coalesce(F.contains(F.lower(subject), t), F.lit(False)) | \
        F.coalesce(F.contains(F.lower(body), t), F.lit(False))


def term_position(body: Column, term: str) -> Column:
    """Where the term first occurs in the body, from 1; 0 where it doesn't.

    Counted in the body itself: lower-casing can lengthen what comes before.
    """
    upto = F.regexp_extract(body, r"(?isu)\A(.*?)" + re.escape(term), 1)
    found = F.contains(F.lower(body), F.lower(F.lit(term)))
    return F.when(found, F.length(upto) + 1).when(body.isNotNull(), 0)


def term_context(body: Column, term: str) -> Column:
    """160 characters of body from 40 before the first match, clamped to the start."""
    pos = term_position(body, term)
    return F.substring(body, F.greatest(F.lit(1), pos - 40), F.lit(160))


def daily_volume(emails: DataFrame) -> DataFrame:
    return (emails.filter(F.col("sent_utc").isNotNull())
            .groupBy(utc_day(F.col("sent_utc")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("day"))


def top_senders(emails: DataFrame, persons: DataFrame, k: int = 25) -> DataFrame:
    sent = emails.groupBy("from_person_id").agg(F.count(F.lit(1)).alias("sent"))
    joined = sent.join(
        persons.select(F.col("person_id").alias("from_person_id"), "display_name", "email"),
        "from_person_id")
    sender = F.coalesce(F.col("display_name"), F.col("email")).alias("sender")
    return (joined.groupBy(sender).agg(F.sum("sent").alias("n"))
            .orderBy(F.desc("n"), F.asc("sender")).limit(k))


def keyword_hits(emails: DataFrame, term: str = "contract", k: int = 50) -> DataFrame:
    hits = emails.filter(term_matches(F.col("subject"), F.col("body"), term))
    return (hits.select("email_id", "sent_utc", "subject",
                        term_context(F.col("body"), term).alias("context"))
            .orderBy(F.asc_nulls_first("sent_utc"), F.asc("email_id")).limit(k))


def keyword_context(emails: DataFrame, term: str = "license") -> DataFrame:
    hits = emails.filter(term_matches(F.col("subject"), F.col("body"), term))
    return hits.select(
        "email_id",
        term_position(F.col("body"), term).cast("int").alias("match_pos"),
        term_context(F.col("body"), term).alias("context"))


def _joined_list(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), ","))


def recipient_lists(emails: DataFrame, recipients: DataFrame, persons: DataFrame) -> DataFrame:
    """Comma-joined To and Cc addresses per message; NULL when there are none."""
    addr = (recipients.filter(F.col("recipient_type").isin("to", "cc"))
            .select("email_id", "person_id", "recipient_type")
            .join(persons.select("person_id", "email"), "person_id"))
    lists = addr.groupBy("email_id").agg(
        F.collect_list(F.when(F.col("recipient_type") == "to", F.col("email"))).alias("to_l"),
        F.collect_list(F.when(F.col("recipient_type") == "cc", F.col("email"))).alias("cc_l"))
    lists = lists.select("email_id", _joined_list(F.col("to_l")).alias("to_emails"),
                         _joined_list(F.col("cc_l")).alias("cc_emails"))
    return emails.select("email_id").join(lists, "email_id", "left")


def emails_flat(emails: DataFrame, persons: DataFrame, recipients: DataFrame) -> DataFrame:
    base = emails.select("email_id", "sent_utc", "year", "month", "day", "hour", "subject",
                         "from_person_id")
    senders = persons.select(F.col("person_id").alias("from_person_id"),
                             F.col("email").alias("from_email"),
                             F.col("display_name").alias("from_name"))
    lists = recipient_lists(emails, recipients, persons)
    return (base.join(senders, "from_person_id", "left")
            .join(lists, "email_id", "left")
            .select("email_id", "sent_utc", "year", "month", "day", "hour", "subject",
                    "from_email", "from_name", "to_emails", "cc_emails"))


def monthly_domain_rollup(emails: DataFrame, domains: DataFrame) -> DataFrame:
    dated = emails.filter(F.col("sent_utc").isNotNull()).select(
        F.year("sent_utc").alias("year"), F.month("sent_utc").alias("month"),
        F.col("from_domain_id").alias("domain_id"))
    named = dated.join(domains.select("domain_id", "domain"), "domain_id", "left").select(
        "year", "month", F.coalesce(F.col("domain"), F.lit("(none)")).alias("domain"))
    rolled = named.rollup("year", "month", "domain").agg(
        F.count(F.lit(1)).alias("n"),
        (F.grouping("year") + F.grouping("month") + F.grouping("domain")).alias("_g"))
    return rolled.select((F.lit(3) - F.col("_g")).cast("int").alias("level"),
                         "year", "month", "domain", "n")


def hour_weekday_activity(emails: DataFrame) -> DataFrame:
    dated = emails.filter(F.col("sent_utc").isNotNull())
    return dated.groupBy(
        (F.weekday("sent_utc") + 1).cast("int").alias("weekday"),
        F.hour("sent_utc").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n"))


def top_recipients(recipients: DataFrame, persons: DataFrame, k: int = 25) -> DataFrame:
    valid = recipients.filter(F.col("recipient_type").isin(*RECIPIENT_TYPES)).select("email_id", "person_id")
    per = valid.groupBy("person_id").agg(F.count_distinct("email_id").alias("n"))
    return (per.join(persons.select("person_id", "email"), "person_id")
            .select("person_id", "email", "n")
            .orderBy(F.desc("n"), F.asc("person_id")).limit(k))


def correspondence_edges(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """(src, dst, messages): distinct messages from each sender to each recipient."""
    sent = emails.filter(F.col("from_person_id").isNotNull()).select(
        "email_id", F.col("from_person_id").alias("src"))
    rec = recipients.filter(F.col("recipient_type").isin(*RECIPIENT_TYPES)).select(
        "email_id", F.col("person_id").alias("dst"))
    pairs = sent.join(rec, "email_id").select("src", "dst", "email_id").distinct()
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("messages"))


def domain_pair_traffic(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    sent = emails.filter(F.col("from_domain_id").isNotNull()).select("email_id", "from_domain_id")
    rec = recipients.filter(F.col("domain_id").isNotNull()).select(
        "email_id", F.col("domain_id").alias("to_domain_id"))
    pairs = sent.join(rec, "email_id").distinct()
    agg = pairs.groupBy("from_domain_id", "to_domain_id").agg(F.count(F.lit(1)).alias("messages"))
    return agg.withColumn("same_domain", F.col("from_domain_id") == F.col("to_domain_id"))


def per_sender_top_recipients(edges: DataFrame, k: int = 5) -> DataFrame:
    """Top-k recipients per sender; the rank filter becomes a per-partition group limit."""
    w = Window.partitionBy("src").orderBy(F.desc("messages"), F.asc("dst"))
    ranked = edges.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("src", "rank", "dst", "messages")


def person_activity_span(emails: DataFrame, recipients: DataFrame, persons: DataFrame) -> DataFrame:
    times = emails.select("email_id", "sent_utc")
    sent = emails.filter(F.col("from_person_id").isNotNull()).select(
        F.col("from_person_id").alias("person_id"), "email_id", "sent_utc",
        F.lit(True).alias("is_sent"))
    received = (recipients.filter(F.col("person_id").isNotNull())
                .select("person_id", "email_id").distinct()
                .join(times, "email_id", "left")
                .select("person_id", "email_id", "sent_utc", F.lit(False).alias("is_sent")))
    both = sent.unionByName(received)
    agg = both.groupBy("person_id").agg(
        F.count(F.when(F.col("is_sent"), F.lit(1))).alias("sent"),
        F.count_distinct(F.when(~F.col("is_sent"), F.col("email_id"))).alias("received"),
        F.min("sent_utc").alias("first_seen"), F.max("sent_utc").alias("last_seen"))
    return (persons.select("person_id").join(agg, "person_id", "left")
            .select("person_id",
                    F.coalesce(F.col("sent"), F.lit(0)).cast("long").alias("sent"),
                    F.coalesce(F.col("received"), F.lit(0)).cast("long").alias("received"),
                    "first_seen", "last_seen"))


def weekly_volume_change(emails: DataFrame) -> DataFrame:
    """Messages per ISO week (Monday start), empty weeks included, with the week-on-week change.

    The week calendar is generated from the first and last week with mail;
    it has one row per week, so the ordered window over it is tiny.
    """
    dated = emails.filter(F.col("sent_utc").isNotNull()).select(
        F.to_date(F.date_trunc("week", "sent_utc")).alias("week_start"))
    counts = dated.groupBy("week_start").agg(F.count(F.lit(1)).alias("n"))
    bounds = counts.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    full = weeks.join(counts, "week_start", "left").select(
        "week_start", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    w = Window.orderBy("week_start")
    return full.withColumn("change", F.col("n") - F.lag("n").over(w))


def sender_moving_average(emails: DataFrame) -> DataFrame:
    daily = (emails.filter(F.col("sent_utc").isNotNull() & F.col("from_person_id").isNotNull())
             .groupBy("from_person_id", utc_day(F.col("sent_utc")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    daynum = F.datediff(F.col("day"), F.lit("1970-01-01"))
    w = Window.partitionBy("from_person_id").orderBy(daynum).rangeBetween(-6, 0)
    return daily.withColumn("avg7", F.sum("n").over(w) / F.lit(7.0))


def bcc_usage(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    sent = emails.filter(F.col("from_person_id").isNotNull()).select("email_id", "from_person_id")
    bcc = recipients.filter(F.col("recipient_type") == "bcc").select("email_id").distinct() \
        .withColumn("has_bcc", F.lit(1))
    flagged = sent.join(bcc, "email_id", "left")
    agg = flagged.groupBy("from_person_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.col("has_bcc")).alias("with_bcc"))
    return agg.withColumn("share", F.col("with_bcc") / F.col("messages"))


def person_messages(emails: DataFrame, recipients: DataFrame, persons: DataFrame,
                    address: str | Column) -> DataFrame:
    """Every stored message an address sent ('from') or received (its recipient type)."""
    target = F.lower(N.utrim(F.lit(address) if isinstance(address, str) else address))
    ids = persons.filter(F.lower(N.utrim(F.col("email"))) == target).select("person_id").distinct()
    sent = emails.select("email_id", F.col("from_person_id").alias("person_id")) \
        .join(ids, "person_id").select("email_id", "person_id", F.lit("from").alias("role"))
    got = recipients.join(ids, "person_id").select(
        "email_id", "person_id", F.col("recipient_type").alias("role"))
    rows = sent.unionByName(got).distinct()
    return rows.join(emails.select("email_id", "sent_utc"), "email_id", "left").select(
        "email_id", "person_id", "role", "sent_utc")


DEFAULT_RANGE = (datetime(2001, 1, 1, tzinfo=timezone.utc), datetime(2001, 4, 1, tzinfo=timezone.utc))


def messages_in_range(emails: DataFrame, start: datetime = DEFAULT_RANGE[0],
                      end: datetime = DEFAULT_RANGE[1]) -> DataFrame:
    """Messages with start <= sent_utc < end; the bounds reach the scan as pushed filters."""
    return (emails.filter((F.col("sent_utc") >= F.lit(start)) & (F.col("sent_utc") < F.lit(end)))
            .select("email_id", "sent_utc", "from_person_id", "subject"))


def domain_summary(domains: DataFrame, persons: DataFrame, emails: DataFrame,
                   recipients: DataFrame) -> DataFrame:
    person_domain = F.substring(F.col("email"), F.instr(F.col("email"), "@") + 1, F.lit(2147483647))
    p = (persons.filter(F.instr(F.col("email"), "@") > 0)
         .groupBy(person_domain.alias("domain")).agg(F.count(F.lit(1)).alias("persons")))
    s = emails.filter(F.col("from_domain_id").isNotNull()).groupBy(
        F.col("from_domain_id").alias("domain_id")).agg(F.count(F.lit(1)).alias("sent"))
    r = (recipients.filter(F.col("domain_id").isNotNull()).select("domain_id", "email_id").distinct()
         .groupBy("domain_id").agg(F.count(F.lit(1)).alias("received")))
    out = (domains.select("domain_id", "domain")
           .join(p, "domain", "left").join(s, "domain_id", "left").join(r, "domain_id", "left"))
    return out.select("domain_id", "domain",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("persons", "sent", "received")])


def keyword_monthly_counts(emails: DataFrame, term: str = "contract") -> DataFrame:
    dated = emails.filter(F.col("sent_utc").isNotNull())
    agg = dated.groupBy(F.year("sent_utc").alias("year"), F.month("sent_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(term_matches(F.col("subject"), F.col("body"), term), F.lit(1))).alias("hits"))
    return agg.withColumn("share", F.col("hits") / F.col("messages"))


WORD = r"[\p{L}\p{Nd}]+"


def body_words(body: Column) -> Column:
    return F.regexp_extract_all(F.lower(body), F.lit(WORD), 0)


def body_term_frequency(emails: DataFrame, k: int = 100) -> DataFrame:
    """Words in the most bodies.  Repeats within a message collapse map-side first."""
    words = emails.filter(F.col("body").isNotNull()).select(
        "email_id", F.explode(body_words(F.col("body"))).alias("word"))
    per_doc = words.groupBy("email_id", "word").agg(F.count(F.lit(1)).alias("c"))
    totals = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("c").alias("occurrences"))
    return totals.orderBy(F.desc("docs"), F.desc("occurrences"), F.asc("word")).limit(k)


def recipient_count_histogram(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    per = (recipients.filter(F.col("person_id").isNotNull())
           .select("email_id", "person_id").distinct()
           .groupBy("email_id").agg(F.count(F.lit(1)).alias("recipients")))
    counted = emails.select("email_id").join(per, "email_id", "left").select(
        F.coalesce(F.col("recipients"), F.lit(0)).cast("long").alias("recipients"))
    return counted.groupBy("recipients").agg(F.count(F.lit(1)).alias("messages"))


TOPIC_PREFIX = r"^(?:(?:re|fw|fwd):(?U)\s*)+"


def subject_topic(subject: Column) -> Column:
    collapsed = F.regexp_replace(F.lower(subject), r"(?U)\s+", " ")
    return N.utrim(F.regexp_replace(collapsed, TOPIC_PREFIX, ""))


def subject_threads(emails: DataFrame) -> DataFrame:
    topics = emails.select(subject_topic(F.col("subject")).alias("topic"), "from_person_id", "sent_utc")
    agg = topics.filter(F.col("topic") != "").groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("from_person_id").alias("senders"),
        F.min("sent_utc").alias("first_sent"), F.max("sent_utc").alias("last_sent"))
    return agg.filter(F.col("messages") >= 2)


def new_correspondents_monthly(emails: DataFrame) -> DataFrame:
    dated = emails.filter(F.col("sent_utc").isNotNull() & F.col("from_person_id").isNotNull()) \
        .select("from_person_id", "sent_utc")
    firsts = dated.groupBy("from_person_id").agg(F.min("sent_utc").alias("first"))
    new = firsts.groupBy(F.year("first").alias("year"), F.month("first").alias("month")).agg(
        F.count(F.lit(1)).alias("new_senders"))
    active = dated.groupBy(F.year("sent_utc").alias("year"), F.month("sent_utc").alias("month")).agg(
        F.count_distinct("from_person_id").alias("active_senders"))
    return new.join(active, ["year", "month"], "left").select("year", "month", "new_senders", "active_senders")


def monthly_message_sample(emails: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample by a seeded hash of email_id: reproducible whatever the partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("email_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = emails.filter(F.col("sent_utc").isNotNull() & (u < F.lit(fraction)))
    return chosen.select("email_id", F.year("sent_utc").alias("year"), F.month("sent_utc").alias("month"))


def trimmed_id(c: Column) -> Column:
    return N.utrim(c)


def orphan_replies(emails: DataFrame) -> DataFrame:
    ids = emails.select(trimmed_id(F.col("message_id")).alias("_mid")).filter(F.col("_mid").isNotNull())
    replies = emails.select("email_id", "in_reply_to", trimmed_id(F.col("in_reply_to")).alias("_mid")) \
        .filter(F.col("_mid") != "")
    return replies.join(ids, "_mid", "left_anti").select("email_id", "in_reply_to")


def reply_latency(emails: DataFrame) -> DataFrame:
    parents = (emails.select(trimmed_id(F.col("message_id")).alias("_mid"), "email_id", "sent_utc")
               .groupBy("_mid").agg(F.min_by(F.struct("email_id", "sent_utc"), F.col("email_id")).alias("p")))
    replies = emails.select("email_id", "sent_utc", trimmed_id(F.col("in_reply_to")).alias("_mid"))
    joined = replies.join(parents, "_mid")
    return joined.select(
        "email_id", F.col("p.email_id").alias("parent_email_id"),
        (F.unix_seconds("sent_utc") - F.unix_seconds(F.col("p.sent_utc"))).alias("latency_seconds"))


def domain_internal_share(emails: DataFrame, recipients: DataFrame, domains: DataFrame) -> DataFrame:
    """Per sender domain, the share of its messages' recipients who belong to the same domain."""
    sent = emails.where("from_domain_id is not null").select("email_id", "from_domain_id").distinct()
    same = F.coalesce(F.col("domain_id") == F.col("from_domain_id"), F.lit(False))
    pairs = (recipients.join(sent, "email_id").groupBy("from_domain_id", "email_id", "person_id").agg(F.max(same).alias("internal"))
             .groupBy("from_domain_id").agg(F.count(F.lit(1)).alias("recipients"), F.count_if("internal").alias("internal_recipients")))
    names = domains.groupBy(F.col("domain_id").alias("from_domain_id")).agg(F.min("domain").alias("domain"))
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("recipients", "internal_recipients")]
    return (sent.select("from_domain_id").distinct().join(names, "from_domain_id", "left").join(pairs, "from_domain_id", "left")
            .select("from_domain_id", "domain", *counted, (F.col("internal_recipients") / F.col("recipients")).alias("internal_share")))

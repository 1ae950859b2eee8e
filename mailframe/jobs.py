"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every function reads the archive tables it needs from ``tables_dir``
(``<name>.parquet``), builds one lazy DataFrame plan and returns it.  Jobs
that write (quarantine, quality figures, models, warehouse snapshots) put
their output in a fresh folder under ``spark.checkpoint.dir``; sanity
figures of all runs share one table there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.operators import (classify, communities, contacts, conversations, graph, identities, intake, model, quality,
                                 reconcile, reports, search, similarity, sketches, trends)
from mailframe.operators import messages as Mo
from mailframe.plans import pseudonyms, upkeep
from mailframe.session import ensure_checkpoint_dir, work_dir
from mailframe.sources.tables import read_table, spread, stored_warehouse


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "mail_raw"))


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_contacts")


# ---------------------------------------------------------------- raw mail

def message_headers(spark, tables_dir):
    return Mo.message_headers(_raw(spark, tables_dir))


def message_bodies(spark, tables_dir):
    return Mo.message_bodies(_raw(spark, tables_dir))


def attachment_inventory(spark, tables_dir):
    return Mo.attachment_inventory(_raw(spark, tables_dir))


def authored_text(spark, tables_dir):
    return Mo.authored_text(_raw(spark, tables_dir))


def valid_messages(spark, tables_dir):
    return Mo.valid_message_records(_raw(spark, tables_dir))


def sent_utc(spark, tables_dir):
    return Mo.sent_utc(_raw(spark, tables_dir))


def calendar_parts(spark, tables_dir):
    return Mo.calendar_parts(_raw(spark, tables_dir))


def address_mentions(spark, tables_dir):
    return Mo.address_mentions(_raw(spark, tables_dir))


def body_fingerprint(spark, tables_dir):
    return Mo.body_fingerprint(_raw(spark, tables_dir))


def message_key(spark, tables_dir):
    return Mo.message_keys(_raw(spark, tables_dir))


def senders(spark, tables_dir):
    return Mo.senders(_raw(spark, tables_dir))


def messages_deduplicated(spark, tables_dir):
    return Mo.messages_deduplicated(_raw(spark, tables_dir))


def name_candidates(spark, tables_dir):
    return Mo.name_candidates(_raw(spark, tables_dir))


def _checkpointed(df: DataFrame, name: str) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _warehouse(spark, tables_dir) -> model.Warehouse:
    return model.build_warehouse(Mo.parsed_messages(_raw(spark, tables_dir)), stage=_checkpointed)


def _links(spark, tables_dir) -> model.Warehouse:
    return model.build_links(Mo.parsed_messages(_raw(spark, tables_dir)), stage=_checkpointed)


def _header_mentions(spark, tables_dir) -> DataFrame:
    """Who is named in the headers; bodies are neither parsed nor stored."""
    return _checkpointed(model.dimension_mentions(Mo.with_headers(_raw(spark, tables_dir)), keep=()), "mentions")


def persons(spark, tables_dir):
    return model.persons(_header_mentions(spark, tables_dir))


def domains(spark, tables_dir):
    return model.domains(_header_mentions(spark, tables_dir))


def emails(spark, tables_dir):
    return _warehouse(spark, tables_dir).emails


def email_recipients(spark, tables_dir):
    return _links(spark, tables_dir).email_recipients


def surrogate_keys(spark, tables_dir):
    return model.surrogate_keys(_links(spark, tables_dir))


def late_arrivals(spark, tables_dir, lag_days: int = 7):
    return intake.late_arrivals(_raw(spark, tables_dir), lag_days)


def message_id_conflicts(spark, tables_dir):
    return intake.message_id_conflicts(_raw(spark, tables_dir))


def mailbox_folder_volume(spark, tables_dir):
    return intake.mailbox_folder_volume(_raw(spark, tables_dir))


def mailbox_completeness(spark, tables_dir):
    """Mailboxes with the number of messages they lack; a list of those is written beside."""
    return intake.mailbox_completeness(_raw(spark, tables_dir), work_dir(spark, "mailbox_completeness"))


def _quarantine(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    """Write rejected records, and how many there are for each reason; both as stored."""
    from mailframe.session import work_dir
    out = work_dir(spark, "raw_record_validation")
    intake.raw_record_validation(_raw(spark, tables_dir)).write.parquet(f"{out}/quarantine")
    rejected = spark.read.parquet(f"{out}/quarantine")
    rejected.groupBy("reason").count().write.parquet(f"{out}/reasons")
    return rejected, spark.read.parquet(f"{out}/reasons")


def raw_record_validation(spark, tables_dir):
    """The raw records set aside, read back from the quarantine table."""
    return _quarantine(spark, tables_dir)[0]


def auto_mail_classifier(spark, tables_dir):
    """Score every raw message; the model and its cross-validated agreement are saved beside the scores."""
    from mailframe.session import work_dir
    run = classify.train_and_score(_raw(spark, tables_dir), read_table(spark, tables_dir, "mail_labels"))
    out = work_dir(spark, "auto_mail_classifier")
    run.model.write().save(f"{out}/model")
    run.cross_validated.write.parquet(f"{out}/cross_validated")
    return run.scores


# ---------------------------------------------------------------- contacts

def names_decoded(spark, tables_dir):
    return contacts.names_decoded(_contacts(spark, tables_dir))


def names_without_dn(spark, tables_dir):
    return contacts.names_without_dn(_contacts(spark, tables_dir))


def names_trimmed(spark, tables_dir):
    return contacts.names_trimmed(_contacts(spark, tables_dir))


def names_reordered(spark, tables_dir):
    return contacts.names_reordered(_contacts(spark, tables_dir))


def names_cased(spark, tables_dir):
    return contacts.names_cased(_contacts(spark, tables_dir))


def names_from_address(spark, tables_dir):
    return contacts.names_from_address(_contacts(spark, tables_dir))


def names_normalized(spark, tables_dir):
    return contacts.names_normalized(_contacts(spark, tables_dir))


def address_domains(spark, tables_dir):
    return contacts.address_domains(_contacts(spark, tables_dir))


def contact_directory(spark, tables_dir):
    return contacts.contact_directory(_contacts(spark, tables_dir))


# ---------------------------------------------------------------- stored warehouse

def _stored(spark, tables_dir):
    return stored_warehouse(spark, tables_dir)


def recipient_lists(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.recipient_lists(w["emails"], w["email_recipients"], w["persons"])


def emails_flat(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.emails_flat(w["emails"], w["persons"], w["email_recipients"])


def daily_volume(spark, tables_dir):
    return reports.daily_volume(_stored(spark, tables_dir)["emails"])


def top_senders(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.top_senders(w["emails"], w["persons"])


def keyword_hits(spark, tables_dir, term: str = "contract"):
    return reports.keyword_hits(_stored(spark, tables_dir)["emails"], term)


def keyword_context(spark, tables_dir, term: str = "license"):
    return reports.keyword_context(_stored(spark, tables_dir)["emails"], term)


def keyword_monthly_counts(spark, tables_dir, term: str = "contract"):
    return reports.keyword_monthly_counts(_stored(spark, tables_dir)["emails"], term)


def table_counts(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return quality.table_counts(w["emails"], w["persons"], w["domains"])


def dated_messages(spark, tables_dir):
    return quality.dated_messages(_stored(spark, tables_dir)["emails"])


def date_part_coverage(spark, tables_dir):
    return quality.date_part_coverage(_stored(spark, tables_dir)["emails"])


def duplicate_bodies(spark, tables_dir):
    return quality.duplicate_bodies(_stored(spark, tables_dir)["emails"])


def named_persons(spark, tables_dir):
    return quality.named_persons(_stored(spark, tables_dir)["persons"])


def constraint_violations(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return quality.constraint_violations(w["emails"], w["persons"], w["domains"], w["email_recipients"])


def monthly_domain_rollup(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.monthly_domain_rollup(w["emails"], w["domains"])


def hour_weekday_activity(spark, tables_dir):
    return reports.hour_weekday_activity(_stored(spark, tables_dir)["emails"])


def top_recipients(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.top_recipients(w["email_recipients"], w["persons"])


def correspondence_edges(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.correspondence_edges(w["emails"], w["email_recipients"])


def domain_pair_traffic(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.domain_pair_traffic(w["emails"], w["email_recipients"])


def per_sender_top_recipients(spark, tables_dir):
    return reports.per_sender_top_recipients(correspondence_edges(spark, tables_dir))


def person_activity_span(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.person_activity_span(w["emails"], w["email_recipients"], w["persons"])


def weekly_volume_change(spark, tables_dir):
    return reports.weekly_volume_change(_stored(spark, tables_dir)["emails"])


def sender_moving_average(spark, tables_dir):
    return reports.sender_moving_average(_stored(spark, tables_dir)["emails"])


def bcc_usage(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.bcc_usage(w["emails"], w["email_recipients"])


def person_messages(spark, tables_dir, address: str | None = None):
    """Messages of one address; without an address, that of the lowest person id."""
    w = _stored(spark, tables_dir)
    if address is None:
        target = w["persons"].orderBy("person_id").select("email").limit(1).scalar()
    else:
        target = address
    return reports.person_messages(w["emails"], w["email_recipients"], w["persons"], target)


def messages_in_range(spark, tables_dir, start=None, end=None):
    e = _stored(spark, tables_dir)["emails"]
    lo, hi = reports.DEFAULT_RANGE
    return reports.messages_in_range(e, start or lo, end or hi)


def domain_summary(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.domain_summary(w["domains"], w["persons"], w["emails"], w["email_recipients"])


def orphan_replies(spark, tables_dir):
    return reports.orphan_replies(_stored(spark, tables_dir)["emails"])


def reply_latency(spark, tables_dir):
    return reports.reply_latency(_stored(spark, tables_dir)["emails"])


def body_term_frequency(spark, tables_dir):
    return reports.body_term_frequency(_stored(spark, tables_dir)["emails"])


def recipient_count_histogram(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.recipient_count_histogram(w["emails"], w["email_recipients"])


def subject_threads(spark, tables_dir):
    return reports.subject_threads(_stored(spark, tables_dir)["emails"])


def new_correspondents_monthly(spark, tables_dir):
    return reports.new_correspondents_monthly(_stored(spark, tables_dir)["emails"])


def monthly_message_sample(spark, tables_dir, fraction: float = 0.01, seed: int = 42):
    return reports.monthly_message_sample(_stored(spark, tables_dir)["emails"], fraction, seed)


def approx_distinct_correspondents(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return sketches.approx_distinct_correspondents(w["emails"], w["email_recipients"])


def approx_daily_distinct_senders(spark, tables_dir):
    return sketches.approx_daily_distinct_senders(_stored(spark, tables_dir)["emails"])


def approx_body_length_quantiles(spark, tables_dir):
    return sketches.approx_body_length_quantiles(_stored(spark, tables_dir)["emails"])


def heavy_hitter_senders(spark, tables_dir):
    return sketches.heavy_hitter_senders(_stored(spark, tables_dir)["emails"])


def near_duplicate_bodies(spark, tables_dir):
    return similarity.near_duplicate_bodies(_stored(spark, tables_dir)["emails"])


def reply_threads(spark, tables_dir):
    return graph.reply_threads(_stored(spark, tables_dir)["emails"])


def thread_depth(spark, tables_dir):
    return graph.thread_depth(_stored(spark, tables_dir)["emails"])


def person_pagerank(spark, tables_dir):
    edges = correspondence_edges(spark, tables_dir).withColumnRenamed("messages", "weight")
    return graph.pagerank(edges)


def person_communities(spark, tables_dir):
    return communities.communities(correspondence_edges(spark, tables_dir))


def person_identities(spark, tables_dir):
    """Which stored persons are one human with several addresses."""
    w = _stored(spark, tables_dir)
    return identities.identities(w["persons"], w["emails"], w["email_recipients"])


def thread_summary(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return conversations.thread_summary(w["emails"], w["email_recipients"])


def inferred_replies(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return conversations.inferred_replies(w["emails"], w["email_recipients"])


def domain_internal_share(spark, tables_dir):
    w = _stored(spark, tables_dir)
    return reports.domain_internal_share(w["emails"], w["email_recipients"], w["domains"])


def monthly_rising_terms(spark, tables_dir):
    return trends.monthly_rising_terms(_stored(spark, tables_dir)["emails"])


def message_topics(spark, tables_dir):
    """The main topic of each stored message; the model and the topics' words are saved beside."""
    found = trends.message_topics(_stored(spark, tables_dir)["emails"])
    out = work_dir(spark, "message_topics")
    if found.model:
        found.model.write().save(f"{out}/model")
    found.words.write.parquet(f"{out}/words")
    return found.messages


def evidence_export(spark, tables_dir, terms: tuple[str, ...] = ("contract",)):
    """Write whole conversations that mention any of the terms, in reading order."""
    return conversations.export_conversations(spark, _stored(spark, tables_dir), list(terms), work_dir(spark, "evidence_export"))


# ---------------------------------------------------------------- loading

def mail_batch_merge(spark, tables_dir):
    """Merge ``mail_batch`` into the stored warehouse as a new committed snapshot."""
    from mailframe.plans import load
    from mailframe.session import work_dir
    root = work_dir(spark, "mail_batch_merge")
    batch = read_table(spark, tables_dir, "mail_batch")
    outcome = load.merge_batch(spark, root, batch, "mail_batch", initial=_stored(spark, tables_dir))
    return outcome.counts


def export_reconciliation(spark, tables_dir):
    """What a later export and the stored warehouse hold of each message, and whether it is the same."""
    return reconcile.reconcile(spread(read_table(spark, tables_dir, "mail_batch")), _stored(spark, tables_dir)["emails"])


def warehouse_repair(spark, tables_dir):
    """Write a repaired copy of the stored warehouse and count what was mended."""
    return upkeep.repair(spark, _stored(spark, tables_dir), work_dir(spark, "warehouse_repair"))


def person_erasure(spark, tables_dir, address: str | None = None):
    """Write a copy of the stored warehouse without one person: that of ``address``, else of the lowest person id."""
    w = _stored(spark, tables_dir)
    if address is None:
        first = w["persons"].orderBy("person_id").select("email").first()
        address = first.email if first else ""
    return upkeep.erase_person(spark, w, address, work_dir(spark, "person_erasure"))


def archive_pseudonymisation(spark, tables_dir):
    """Load the raw mail, then write a copy of the loaded tables in which pseudonyms replace all addresses."""
    from mailframe.plans import load
    from mailframe.sources import warehouse
    root = work_dir(spark, "archive_pseudonymisation")
    load.load_records(spark, _raw(spark, tables_dir), f"{root}/loaded")
    return pseudonyms.write_pseudonymised(spark, warehouse.open_snapshot(spark, f"{root}/loaded"), f"{root}/shared")


# ---------------------------------------------------------------- analyst entry points

def message_search(spark, tables_dir, query: str = "contract", k: int = 50):
    """Index all stored messages, then answer the query from the written index."""
    path = work_dir(spark, "message_search")
    search.write_index(_stored(spark, tables_dir)["emails"], path)
    return search.search(spark, path, query, k)


def warehouse_flat_view(spark, tables_dir):
    from mailframe.plans import analysis
    return analysis.register_warehouse(spark, _stored(spark, tables_dir))


def warehouse_sql_params(spark, tables_dir, sql: str | None = None, params: dict | None = None):
    from mailframe.plans import analysis
    return analysis.warehouse_sql(spark, _stored(spark, tables_dir), sql or analysis.EXAMPLE_SQL,
                                  params if params is not None else analysis.example_params())


def analysis_report_run(spark, tables_dir, term: str = "contract"):
    from mailframe.plans import analysis
    return analysis.report_run(_stored(spark, tables_dir), term)


def sanity_check_run(spark, tables_dir, figures: str | None = None):
    """One figure per check; every run is added to one table, ``figures``, with its time."""
    from mailframe.plans import analysis
    from mailframe.session import checkpoint_root
    return analysis.sanity_run(_stored(spark, tables_dir), figures or f"{checkpoint_root(spark)}/mailframe/sanity_figures")


def raw_record_quarantine(spark, tables_dir):
    """How many raw records were set aside for each reason."""
    return _quarantine(spark, tables_dir)[1]

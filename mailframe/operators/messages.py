"""Per-message parsing: headers, bodies, send times, addresses and identity.

Each function takes a raw message DataFrame (``src_seq``, ``file``,
``message``, optionally ``loaded_at``) and returns a narrow keyed result.
They compose: :func:`parsed_messages` builds the one wide staging table
that the warehouse jobs share, and the single-purpose queries project it.
Everything is a narrow (shuffle-free) projection except
:func:`messages_deduplicated`, which aggregates by message key.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.functions import addresses as A
from mailframe.functions import attachments
from mailframe.functions import dates as D
from mailframe.functions import headers as H
from mailframe.functions import mime as M
from mailframe.functions import names as N
from mailframe.functions import quoting

# Headers that tell how a body is written, and the columns that hold them until it is read
BODY_HEADERS = [("Content-Type", "_type"), ("Content-Transfer-Encoding", "_coding")]
ROLES = ["from", "to", "cc", "bcc"]
ROLE_HEADERS = {"from": "from_hdr", "to": "to_hdr", "cc": "cc_hdr", "bcc": "bcc_hdr"}
# Rank of each role in first-seen order.
ROLE_RANK = {"from": 0, "to": 1, "cc": 2, "bcc": 3}


def valid_messages(raw: DataFrame) -> DataFrame:
    """Records that can be parsed: every record whose message is not NULL."""
    return raw.filter(F.col("message").isNotNull())


def with_headers(raw: DataFrame) -> DataFrame:
    """Add the header block and the thirteen header columns; a block is read once for all of them."""
    df = valid_messages(raw).withColumn("_block", H.header_block(F.col("message")))
    kept = df.columns
    df = df.withColumns({"_names": H.header_names(F.col("_block")), "_values": H.header_values(F.col("_block"))})
    cols = []
    for name, out in [*H.HEADER_COLUMNS, *BODY_HEADERS]:
        value = H.listed_value(F.col("_names"), F.col("_values"), name)
        if out == "message_id":
            value = H.rtrim_space(value)
        cols.append(value.alias(out))
    return df.select(*kept, *cols)


def with_body(df: DataFrame) -> DataFrame:
    """Add ``body`` and ``body_sha256`` (hex SHA-256 of the UTF-8 body).

    Plain single-part mail stays in the JVM, Python reads only MIME or encoded mail.  What is used
    more than once is a column of its own, so that it is worked out once.
    """
    if "_block" not in df.columns:
        df = df.withColumn("_block", H.header_block(F.col("message")))
        df = df.withColumns({out: H.header_value(F.col("_block"), name) for name, out in BODY_HEADERS})
    df = df.withColumn("_text", H.raw_body(F.col("message"), F.col("_block")))
    ctype = F.lower(F.regexp_extract("_type", r"^\s*([^;\s]+)", 1))
    cte = F.lower(H.rtrim_space(F.regexp_replace("_coding", r"^\s+", "")))
    df = df.withColumn("_mime", ctype.startswith("multipart/") | cte.isin(*M.ENCODED))
    decoded = M.mime_body(*[F.when(F.col("_mime"), F.col(c)) for c in ("_type", "_coding", "_text")])
    return (df.withColumn("body", F.when(F.col("_mime"), decoded).otherwise(F.col("_text")))
              .withColumn("body_sha256", F.sha2(F.col("body"), 256)).drop("_type", "_coding", "_text", "_mime"))


def with_sent(df: DataFrame) -> DataFrame:
    """Add ``sent_utc`` and its UTC calendar parts (all NULL together)."""
    sent = D.parse_rfc2822_utc(F.col("date_hdr"))
    return (df.withColumn("sent_utc", sent)
              .withColumn("year", F.year("sent_utc"))
              .withColumn("month", F.month("sent_utc"))
              .withColumn("day", F.dayofmonth("sent_utc"))
              .withColumn("hour", F.hour("sent_utc")))


def message_key_column() -> Column:
    """Message-ID, or the body fingerprint when the Message-ID is ''."""
    return F.when(F.col("message_id") != "", F.col("message_id")).otherwise(F.col("body_sha256"))


def parsed_messages(raw: DataFrame) -> DataFrame:
    """The wide staging table: headers, body, fingerprint, key, send time."""
    df = with_sent(with_body(with_headers(raw)))
    return df.withColumn("message_key", message_key_column()).drop("_block", "message")


# ---------------------------------------------------------------- queries

def message_headers(raw: DataFrame) -> DataFrame:
    return with_headers(raw).select("src_seq", *[out for _, out in H.HEADER_COLUMNS])


def message_bodies(raw: DataFrame) -> DataFrame:
    return with_body(valid_messages(raw)).select("src_seq", "body")


def authored_text(raw: DataFrame) -> DataFrame:
    """What the author of each record wrote, without quoted or forwarded mail."""
    found = message_bodies(raw).select("src_seq", quoting.authored_text(F.col("body")).alias("a"))
    return found.select("src_seq", "a.authored", "a.has_quoted")


def body_fingerprint(raw: DataFrame) -> DataFrame:
    return with_body(valid_messages(raw)).select("src_seq", "body_sha256")


def sent_utc(raw: DataFrame) -> DataFrame:
    return with_sent(with_headers(raw)).select("src_seq", "sent_utc")


def calendar_parts(raw: DataFrame) -> DataFrame:
    return with_sent(with_headers(raw)).select("src_seq", "year", "month", "day", "hour")


def message_keys(raw: DataFrame) -> DataFrame:
    df = with_body(with_headers(raw))
    return df.select("src_seq", message_key_column().alias("message_key"))


def attachment_inventory(raw: DataFrame) -> DataFrame:
    """One row per file attached to a message; only multipart mail that names an attachment reaches Python."""
    block = H.header_block(F.col("message"))
    mixed = (valid_messages(raw).where(F.col("message").rlike(r"(?i)content-disposition:\s*attachment"))
             .select("src_seq", H.header_value(block, "Content-Type").alias("kind"), H.raw_body(F.col("message"), block).alias("body"))
             .where(F.lower("kind").contains("multipart/")))
    inventory = attachments.inventory

    def run(batches):
        for rows in batches:
            found = [(seq, *row) for seq, kind, body in rows.itertuples(index=False) for row in inventory(kind, body)]
            yield pd.DataFrame(found, columns=["src_seq", "pos", "filename", "content_type", "bytes", "sha256"]).astype({"bytes": "Int64"})

    return mixed.mapInPandas(run, "src_seq long, pos int, filename string, content_type string, bytes long, sha256 string")


def valid_message_records(raw: DataFrame) -> DataFrame:
    return valid_messages(raw).select("src_seq", "file")


def messages_deduplicated(raw: DataFrame) -> DataFrame:
    """One row per message key: its first record, copies and distinct bodies.

    A single hash aggregate with map-side partial aggregation; a hot key
    (one address holding a third of the rows) is pre-combined on every
    mapper before the shuffle.
    """
    keys = with_body(with_headers(raw)).select(
        "src_seq", message_key_column().alias("message_key"), "body_sha256")
    return keys.groupBy("message_key").agg(
        F.min("src_seq").alias("first_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("body_sha256").alias("distinct_bodies"),
    )


# ---------------------------------------------------------------- addresses

def _tagged(role: str, header: Column) -> Column:
    """The parsed addresses of one header as structs tagged with role and position."""
    return F.transform(A.parse_address_list(header),
                       lambda x, i: F.struct(F.lit(role).alias("role"), i.alias("pos"),
                                             x["email"].alias("email"), x["raw_name"].alias("raw_name")))


def mention_rows(df: DataFrame, roles: list[str] | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """One row per address of From/To/Cc/Bcc: (src_seq, role, pos, email, raw_name).

    ``df`` must carry the header columns.  Positions count the non-empty
    entries of a header from 0.  All roles are exploded from one
    concatenated array, so the input is read once.  ``keep`` columns are
    carried along.
    """
    keep = keep or []
    parts = [_tagged(role, F.col(ROLE_HEADERS[role])) for role in roles or ROLES]
    tagged = parts[0] if len(parts) == 1 else F.concat(*parts)
    return df.select("src_seq", *keep, F.explode(tagged).alias("m")).select(
        "src_seq", F.col("m.role").alias("role"), F.col("m.pos").cast("int").alias("pos"),
        F.col("m.email").alias("email"), F.col("m.raw_name").alias("raw_name"), *keep)


def with_mention_names(mentions: DataFrame) -> DataFrame:
    """Add the cleaned ``name``: the normalised display name, else one derived from the address."""
    return N.with_normalized_name(mentions, "raw_name", "email", "name", fallback_to_address=True)


def address_mentions(raw: DataFrame) -> DataFrame:
    mentions = with_mention_names(mention_rows(with_headers(raw)))
    return mentions.select("src_seq", "role", "pos", "email", "name")


def with_senders(df: DataFrame) -> DataFrame:
    """Add from_email and from_name from the first From address of each message.

    Computed per message from its own header (no join): the first entry of
    the parsed From list, its cleaned name, then the X-From fallback.
    """
    return with_sender_names(with_from_entry(df), "from_name").drop("from_entry")


def with_from_entry(df: DataFrame) -> DataFrame:
    """Add from_email and from_entry, the first From address and the text it stands in."""
    first = F.get(A.address_entries(F.col("from_hdr")), 0)
    return df.withColumns({"from_email": first["email"], "from_entry": first["entry"]})


def with_sender_names(df: DataFrame, out: str, email: str = "from_email", entry: str = "from_entry") -> DataFrame:
    """Add the cleaned name of an address entry; without one, ``x_from`` names the sender unless it is NULL."""
    # both decodings read only header text, so they share one Python round trip
    tmp = df.withColumn("_raw", A.entry_name(F.col(entry)))
    tmp = tmp.withColumn("_ff_dec", N.decoded(F.col("_raw"))).withColumn("_x_dec", N.decoded(F.col("x_from")))
    tmp = N.with_normalized_decoded(tmp, "_ff_dec", email, "_ff_name", fallback_to_address=True)
    tmp = tmp.withColumn("_ff_name", F.when(F.col(email).isNotNull(), F.col("_ff_name")))
    use_x = (F.col("_ff_name").isNull() & F.col(email).isNotNull()
             & (F.col("x_from") != "") & ~F.col("x_from").contains("@"))
    tmp = tmp.withColumn("_x_dec", F.when(use_x, F.col("_x_dec")))
    tmp = N.with_normalized_decoded(tmp, "_x_dec", email, "_x_name", fallback_to_address=True)
    name = F.when(use_x, F.col("_x_name")).otherwise(F.col("_ff_name"))
    return tmp.withColumn(out, name).drop("_raw", "_ff_dec", "_ff_name", "_x_dec", "_x_name")


def senders(raw: DataFrame) -> DataFrame:
    return with_senders(with_headers(raw)).select("src_seq", "from_email", "from_name")


def candidate(name: Column) -> Column:
    """A name that can stand for a person: NULL if it still carries '<', '>' or an X.500 name."""
    return F.when(~(name.contains("<") | name.contains(">") | N.has_dn(name)), name)


def name_candidates(raw: DataFrame) -> DataFrame:
    """Each mention with its candidate person name; the first From mention takes the sender's name."""
    m = with_mention_names(mention_rows(with_senders(with_headers(raw)), ROLES, keep=["from_name"]))
    name = F.when((F.col("role") == "from") & (F.col("pos") == 0), F.col("from_name")).otherwise(F.col("name"))
    return m.withColumn("name", name).select("src_seq", "role", "pos", "email", candidate(F.col("name")).alias("candidate"))

"""Lenient RFC 5322 address-list parsing with native expressions.

An address header is split into entries at commas and semicolons that lie
outside quoted strings, angle brackets and comments.  A group's display
name (``undisclosed-recipients:``) is dropped so only its members count.
Each entry then yields a raw display name and an address:

* ``name <addr>`` gives the phrase (quotes removed, comments dropped) and
  the text in the first angle brackets outside quotes;
* ``addr (comment)`` gives the comment as the name;
* anything else is a bare address, so an unquoted ``Doe, Jane <j@x>``
  yields ``doe`` and ``j@x``.

Addresses are trimmed and lower-cased; empty ones are dropped.  The whole
thing is one ``regexp_extract_all`` plus higher-order array functions, so a
header of several hundred addresses never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailframe.functions.headers import trim_space

QUOTED = r'"(?:[^"\\]|\\.)*+"?'
ENTRY = r'(?:' + QUOTED + r'|<[^>]*+>?|\([^)]*+\)?|[^,;"<(]++)++'
GROUP_PREFIX = r'^(?:"(?:[^"\\]|\\.)*+"[ \t\r\n]*+|[^"<>()@,;:]*+):'
ANGLE_ADDR = r'^((?:"(?:[^"\\]|\\.)*+"|\([^)]*+\)|[^"<(]++)*+)<([^>]*+)>?'
COMMENT = r'\(([^)]*+)\)?'
QUOTED_OR_COMMENT = r'("(?:[^"\\]|\\.)*+"?)|\([^)]*+\)?'


def _unquote_phrase(phrase: Column) -> Column:
    no_comments = F.regexp_replace(phrase, QUOTED_OR_COMMENT, "$1")
    unquoted = F.regexp_replace(no_comments, r'"((?:[^"\\]|\\.)*+)"?', "$1")
    unescaped = F.regexp_replace(unquoted, r"\\(.)", "$1")
    return trim_space(F.regexp_replace(unescaped, r"(?U)\s+", " "))


def entry_name(entry: Column) -> Column:
    """The raw display name of one entry of :func:`address_entries`."""
    comments = trim_space(F.array_join(F.regexp_extract_all(entry, F.lit(COMMENT), 1), " "))
    return F.when(entry.rlike(ANGLE_ADDR), _unquote_phrase(F.regexp_extract(entry, ANGLE_ADDR, 1))).otherwise(comments)


def _entry_email(entry: Column) -> Column:
    addr = F.when(entry.rlike(ANGLE_ADDR), F.regexp_extract(entry, ANGLE_ADDR, 2)).otherwise(
        F.regexp_replace(entry, COMMENT, ""))
    return F.lower(trim_space(addr))


def address_entries(header: Column) -> Column:
    """array<struct<entry, email>> of the non-empty addresses in a header; names are not worked out yet.

    Each entry is cleaned in a step of its own, as later steps name it several times.
    """
    found = F.regexp_extract_all(F.coalesce(header, F.lit("")), F.lit(ENTRY), 0)
    cleaned = F.transform(found, lambda e: trim_space(F.regexp_replace(trim_space(e), GROUP_PREFIX, "")))
    return F.filter(F.transform(cleaned, lambda e: F.struct(e.alias("entry"), _entry_email(e).alias("email"))),
                    lambda x: x["email"] != "")


def parse_address_list(header: Column) -> Column:
    """array<struct<raw_name, email>> of the non-empty addresses in a header."""
    return F.transform(address_entries(header),
                       lambda x: F.struct(entry_name(x["entry"]).alias("raw_name"), x["email"].alias("email")))


def domain_of(email: Column) -> Column:
    """Text after the first '@', lower-cased and trimmed; NULL without '@' or when empty."""
    d = F.lower(trim_space(F.substring(email, F.instr(email, "@") + 1, F.lit(2147483647))))
    return F.when(F.instr(email, "@") > 0, F.when(d != "", d))

"""Header-block splitting and header lookup as native Spark expressions.

A message is a header block, an empty line and a body.  A header line has
the form ``Name: value`` (name: printable ASCII other than ':'); a line that
starts with a space or tab continues the previous header, its line break
kept.  The block ends at the first empty line or at the first line of
neither form.  Lines end in LF or CRLF.  Everything here is a regular expression evaluated in the
JVM, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header lines followed by their continuation lines, repeated.  Possessive
# quantifiers keep the matcher from backtracking over long folded lists.
HEADER_BLOCK = r"(?d)^((?:[!-9;-~]++:[^\n]*+(?:\n[ \t][^\n]*+)*+(?:\n|$))*+)"

# Every character with the Unicode property White_Space
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"

# Header name -> output column, in the order the header columns are emitted.
HEADER_COLUMNS = [
    ("Message-ID", "message_id"),
    ("From", "from_hdr"),
    ("To", "to_hdr"),
    ("Cc", "cc_hdr"),
    ("Bcc", "bcc_hdr"),
    ("Subject", "subject"),
    ("Date", "date_hdr"),
    ("In-Reply-To", "in_reply_to"),
    ("References", "msg_references"),
    ("X-From", "x_from"),
    ("X-To", "x_to"),
    ("X-cc", "x_cc"),
    ("X-bcc", "x_bcc"),
]


def header_block(message: Column) -> Column:
    """The header lines of a message ('' when its first line is no header)."""
    return F.regexp_extract(message, HEADER_BLOCK, 1)


def header_value(block: Column, name: str) -> Column:
    """First value of a header, names compared ignoring case; '' when absent.

    The value starts after the colon and any spaces or tabs, keeps folded
    continuation lines with their line breaks and drops the final one.
    """
    pattern = r"(?imd)^" + re.escape(name) + r":[ \t]*+([^\n]*+(?:\n[ \t][^\n]*+)*+)"
    return F.rtrim(F.regexp_extract(block, pattern, 1), F.lit("\r"))


def header_names(block: Column) -> Column:
    """The lower-case names of all headers in a block, in order."""
    return F.regexp_extract_all(F.lower(block), F.lit(r"(?md)^([!-9;-~]++):"), 1)


def header_values(block: Column) -> Column:
    """The values that belong to :func:`header_names`, each as :func:`header_value` gives it."""
    return F.regexp_extract_all(block, F.lit(r"(?md)^[!-9;-~]++:[ \t]*+([^\n]*+(?:\n[ \t][^\n]*+)*+)"), 1)


def listed_value(names: Column, values: Column, name: str) -> Column:
    """:func:`header_value` from lists that were made once for many headers."""
    found = F.get(values, (F.array_position(names, name.lower()) - 1).cast("int"))
    return F.rtrim(F.coalesce(found, F.lit("")), F.lit("\r"))


def raw_body(message: Column, block: Column) -> Column:
    """Text after the header block and the empty line that closes it.

    Without headers the whole text is the body; a leading empty line is the
    separator of an empty header block.  When the block ends at a line that
    is neither a header nor empty, that line starts the body.
    """
    start = F.length(block) + 1
    line_break = F.regexp_extract(F.substring(message, start, F.lit(2)), r"\A\r?\n", 0)
    return F.substring(message, start + F.length(line_break), F.lit(2147483647))


def rtrim_space(c: Column) -> Column:
    """Remove Unicode white space from the end of a string."""
    return F.rtrim(c, F.lit(WHITE_SPACE))


def trim_space(c: Column) -> Column:
    """Remove Unicode white space from both ends of a string."""
    return F.trim(c, F.lit(WHITE_SPACE))

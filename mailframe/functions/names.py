"""Display-name cleaning as Spark column expressions.

The stages run in this order: decode encoded words and HTML entities,
remove X.500 directory names and angle-bracket blocks, strip edge
punctuation and collapse white space, reorder ``Last, First``, recase the
words, and fall back to a name derived from the address.  All stages are
native expressions except decoding, which needs the standard library's
RFC 2047 and HTML tables; that stage runs as an Arrow UDF only on the rows
that contain ``=?`` or ``&`` (see :func:`with_decoded_name`).
"""

from __future__ import annotations

import html
import re
from email.header import decode_header

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle
import sys

# A legacy X.500 name: optional '<', optional '/', O=..., then one or more
# /OU=, /CN=, /GQ= or /DD= segments, then an optional '>'.
X500_NAME = r"(?iU)(?:<\s*)?/?O=[^/>]+(?:/(?:OU|CN|GQ|DD)=[^/>]+)+(?:\s*>)?"
ANGLE_BLOCK = r"<[^>]*>"
EDGE_CHARS = r"""(?U)^[\s"'()\[\]]+|[\s"'()\[\]]+$"""
SPACE_RUN = r"(?U)\s+"

# Lower-case fragments that mark an organisation name; such names keep
# their comma order.
ORGANISATION_WORDS = ["inc", "ltd", "dept", "department", "company"]

# Fragments that make a stored display name dirty.
DIRTY_FRAGMENTS = ["/O=", "CN=", "<", ">", "@"]


def utrim(c: Column) -> Column:
    """Strip Unicode white space from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def letter_count(c: Column) -> Column:
    return F.length(F.regexp_replace(c, r"[^\p{L}]", ""))


# ---------------------------------------------------------------- decoding

_ENCODED_WORD = re.compile(r"(=\?[^?]*\?[qQbB]\?.*?\?=)")
_BACKSLASH = "\ue000"  # stands for one outside encoded words, where the library reads escapes


def _decode_one(value):
    if value is None or value == "":
        return None
    try:
        kept = "".join(x if i % 2 else x.replace("\\", _BACKSLASH) for i, x in enumerate(_ENCODED_WORD.split(value)))
        text = "".join(part if isinstance(part, str) else part.decode(charset or "raw-unicode-escape")
                       for part, charset in decode_header(kept)).replace(_BACKSLASH, "\\")
    except Exception:
        text = value
    text = html.unescape(text.strip())
    return text or None


@pandas_udf(StringType())
def decode_encoded_names(values: pd.Series) -> pd.Series:
    """RFC 2047 words and HTML references, decoded once per distinct value in the batch."""
    cache: dict = {}
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and pd.isna(v)):
            out.append(None)
            continue
        if v not in cache:
            cache[v] = _decode_one(v)
        out.append(cache[v])
    return pd.Series(out, dtype="object")


def needs_decoding(raw: Column) -> Column:
    return F.coalesce(raw.contains("=?") | raw.contains("&"), F.lit(False))


def plain_decoded(raw: Column) -> Column:
    """Decoding for text without encoded words or entities: trim, '' is NULL."""
    t = utrim(raw)
    return F.when(t != "", t)


def decoded(raw: Column) -> Column:
    """The decoded name: NULL for NULL or '', trimmed, '' becomes NULL.

    Only values containing ``=?`` or ``&`` are handed to Python; every other
    row passes NULL to the UDF and is decoded by native expressions, so the
    plan keeps a single pass over its input.
    """
    flag = needs_decoding(raw)
    return F.when(flag, decode_encoded_names(F.when(flag, raw))).otherwise(plain_decoded(raw))


def with_decoded_name(df: DataFrame, raw_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = decoded ``raw_col``."""
    return df.withColumn(out_col, decoded(F.col(raw_col)))


# ---------------------------------------------------------------- stages

def without_dn(name: Column) -> Column:
    """Remove X.500 names, then every '<...>' block."""
    return F.regexp_replace(F.regexp_replace(name, X500_NAME, ""), ANGLE_BLOCK, "")


def has_dn(name: Column) -> Column:
    return name.rlike(X500_NAME)


def trimmed(name: Column) -> Column:
    """Strip white space, quotes, parentheses and brackets from the ends; collapse inner white space."""
    return F.regexp_replace(F.regexp_replace(name, EDGE_CHARS, ""), SPACE_RUN, " ")


def reordered(name: Column, organisation_words: list[str] | None = None) -> Column:
    """'Last, Rest' to 'Rest Last' at the first comma, unless it names an organisation."""
    words = organisation_words or ORGANISATION_WORDS
    org = F.lower(name).rlike("|".join(words))
    last = utrim(F.substring_index(name, ",", 1))
    rest = utrim(F.substring(name, F.instr(name, ",") + 1, F.lit(2147483647)))
    keep = (F.instr(name, ",") == 0) | org | (last == "") | (rest == "")
    return F.when(name.isNull(), F.lit(None).cast("string")).when(keep, name).otherwise(
        F.concat(rest, F.lit(" "), last))


def _recase_piece(piece: Column) -> Column:
    return F.when(piece.rlike(r"^\p{L}+$"),
                  F.concat(F.upper(F.substring(piece, 1, 1)), F.lower(F.substring(piece, 2, 2147483647))),
                  ).otherwise(piece)


def recase_word(word: Column) -> Column:
    """Keep all-capital words of 3+ characters; otherwise capitalise each letter-only piece."""
    keep = (F.length(word) >= 3) & (F.upper(word) == word) & (F.lower(word) != word)
    pieces = F.regexp_extract_all(word, F.lit(r"[-']|[^-']+"), 0)
    return F.when(keep, word).otherwise(F.array_join(F.transform(pieces, _recase_piece), ""))


def cased(name: Column) -> Column:
    """Split on single spaces, drop empty pieces, recase each word, join with one space."""
    words = F.filter(F.split(name, " "), lambda w: w != "")
    return F.when(name.isNotNull(), F.array_join(F.transform(words, recase_word), " "))


def from_address(email: Column) -> Column:
    """A name derived from the local part of an address, or NULL."""
    local = F.substring_index(email, "@", 1)
    spaced = utrim(F.regexp_replace(F.regexp_replace(local, r"[._+\-]+", " "), SPACE_RUN, " "))
    name = cased(spaced)
    ok = email.contains("@") & (spaced != "") & (letter_count(name) >= 2)
    return F.when(ok, name)


def clean_email(email: Column) -> Column:
    e = F.lower(utrim(email))
    return F.when(e != "", e)


def with_normalized_name(df: DataFrame, raw_col: str, email_col: str, out_col: str,
                         organisation_words: list[str] | None = None,
                         fallback_to_address: bool = False) -> DataFrame:
    """Add ``out_col`` = the full display-name rule applied to ``raw_col``."""
    dec = f"_{out_col}_dec"
    df = df.withColumn(dec, decoded(F.col(raw_col)))
    return with_normalized_decoded(df, dec, email_col, out_col, organisation_words,
                                   fallback_to_address).drop(dec)


def with_normalized_decoded(df: DataFrame, dec_col: str, email_col: str, out_col: str,
                            organisation_words: list[str] | None = None,
                            fallback_to_address: bool = False) -> DataFrame:
    """The display-name rule after decoding, one projection per stage.

    Each stage is its own column, so the expensive ones (the recasing
    lambdas) run once per row instead of once per later reference.  With
    ``fallback_to_address`` a missing name is derived from the address.
    """
    tmp = [f"_{out_col}_{i}" for i in range(2)]
    stripped, result = tmp
    df = df.withColumn(stripped, trimmed(without_dn(F.col(dec_col))))
    usable = F.col(stripped).isNotNull() & (F.col(stripped) != "") & ~F.col(stripped).contains("@")
    df = df.withColumn(result, F.when(usable, cased(reordered(F.col(stripped), organisation_words))))
    email = F.col(email_col)
    # CASE evaluates only the chosen branch, so the address is recased only when it is used
    derived = from_address(email)
    missing = derived if fallback_to_address else F.lit(None).cast("string")
    r = F.col(result)
    name = (F.when(r.isNull(), missing)
            .when((F.length(r) < 2) & email.isNotNull(), F.coalesce(derived, missing))
            .when(letter_count(r) < 2, missing)
            .otherwise(r))
    return df.withColumn(out_col, name).drop(*tmp)


def dirty_name(name: Column) -> Column:
    cond = F.lit(False)
    for frag in DIRTY_FRAGMENTS:
        cond = cond | name.contains(frag)
    return cond


# Ship this module's UDFs by value, so executors need no installed copy of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

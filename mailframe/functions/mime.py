"""Body extraction for MIME and transfer-encoded messages.

Plain single-part mail never reaches Python: its body is the raw text after
the header block.  Only messages that are multipart or base64 /
quoted-printable encoded are routed here, through an Arrow-batched pandas
UDF over the standard library's MIME parser.

Rules: a single part gives its decoded payload whatever its type; a
multipart message gives the first ``text/plain`` part (depth first) that is
not an attachment, else the first non-attachment leaf (HTML kept as
markup), else ''.  Decoded bytes are read in the part's declared charset,
else UTF-8, with U+FFFD for invalid bytes; undecoded text is kept literally.
A part that cannot be decoded gives ''.
"""

from __future__ import annotations

import base64
import codecs
import email
import re
from email import policy as email_policy

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle
import sys

ENCODED = ("base64", "quoted-printable")


def _unescaped(text: str) -> bytes:
    return re.sub(rb"=([0-9A-Fa-f]{2})", lambda m: bytes.fromhex(m[1].decode()), text.encode("ascii"))


def _part_text(part) -> str:
    try:
        cte = (part.get("Content-Transfer-Encoding", "") or "").strip().lower()
        payload = part.get_payload()
        if not isinstance(payload, str):
            return ""
        charset = part.get_content_charset() or "utf-8"
        try:
            codecs.lookup(charset)
        except LookupError:
            charset = "utf-8"
        if cte == "base64":
            data = base64.b64decode("".join(payload.split()), validate=True)
            return data.decode(charset, errors="replace")
        if cte == "quoted-printable":
            joined = re.sub(r"=[ \t]*\r?(?:\n|\Z)", "", payload)
            # Escaped and plain bytes can make up one character together
            return re.sub(r"[\x00-\x7f]*=[0-9A-Fa-f]{2}[\x00-\x7f]*", lambda m: _unescaped(m[0]).decode(charset, errors="replace"), joined)
        return payload
    except Exception:
        return ""


def _is_attachment(part) -> bool:
    try:
        return part.get_content_disposition() == "attachment"
    except Exception:
        return False


def extract_body(content_type: str, transfer_encoding: str, body: str) -> str:
    """Readable body of a message given its two MIME headers and raw body text."""
    head = ""
    if content_type:
        head += "Content-Type: " + content_type + "\n"
    if transfer_encoding:
        head += "Content-Transfer-Encoding: " + transfer_encoding + "\n"
    try:
        msg = email.message_from_string(head + "\n" + body, policy=email_policy.compat32)
        if not msg.is_multipart():
            return _part_text(msg)
        for part in msg.walk():
            if not part.is_multipart() and not _is_attachment(part) \
                    and part.get_content_type() == "text/plain":
                return _part_text(part)
        for part in msg.walk():
            if not part.is_multipart() and not _is_attachment(part):
                return _part_text(part)
        return ""
    except Exception:
        return ""


@pandas_udf(StringType())
def mime_body(content_type: pd.Series, transfer_encoding: pd.Series, body: pd.Series) -> pd.Series:
    out = [None if b is None else extract_body(ct or "", te or "", b)
           for ct, te, b in zip(content_type, transfer_encoding, body)]
    return pd.Series(out, dtype="object")


# Ship this module's UDFs by value, so executors need no installed copy of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

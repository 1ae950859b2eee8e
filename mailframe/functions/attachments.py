"""Files attached to a MIME message, found by walking its parts.

Parts are cut at boundary lines in the message's own text, so an attached
message or archive keeps every byte, nested boundaries included.
"""

from __future__ import annotations

import base64
import binascii
import email
import hashlib
import re
import sys
from collections.abc import Iterator
from email.header import decode_header
from email.message import Message
from email.utils import collapse_rfc2231_value

from pyspark import cloudpickle

_EMPTY_LINE = re.compile(r"(?:\A|\n)\r?\n")
_BAD_ESCAPE = re.compile(rb"=(?![0-9A-Fa-f]{2})")


def split_part(text: str) -> tuple[Message, str]:
    """A part's headers, and its text after the first empty line."""
    end = _EMPTY_LINE.search(text)
    return email.message_from_string(text[:end.start() + 1] if end else text), text[end.end():] if end else ""


def parts_between(text: str, boundary: str) -> list[str]:
    """What stands between the boundary lines, without the line break before each; an unclosed last part counts."""
    lines = re.compile(r"^--" + re.escape(boundary) + r"(--)?[ \t]*\r?(?:\n|\Z)", re.M)
    parts, start = [], None
    for found in lines.finditer(text):
        if start is not None:
            parts.append(re.sub(r"\r?\n\Z", "", text[start:max(start, found.start())]))
        start = found.end()
        if found[1]:
            return parts
    return parts if start is None else [*parts, text[start:]]


def attached(headers: Message, text: str) -> Iterator[tuple[Message, str]]:
    """Headers and raw text of every attachment, in order; nothing inside an attachment."""
    kind = headers.get_content_maintype()
    if kind == "multipart":
        boundary = headers.get_boundary()
        inner = [split_part(part) for part in parts_between(text, boundary)] if boundary else []
    else:
        inner = [split_part(text)] if headers.get_content_type() == "message/rfc822" else []
    for part, content in inner:
        if kind == "multipart" and (part.get_content_disposition() or "") == "attachment":
            yield part, content
        else:
            yield from attached(part, content)


def filename(part: Message) -> str | None:
    """The name given for the file, with encoded forms decoded."""
    name = part.get_param("filename", None, "content-disposition")
    if name is None:
        name = part.get_param("name", None, "content-type")
    if name is None:
        return None
    name = collapse_rfc2231_value(name)
    try:
        return "".join(x if isinstance(x, str) else x.decode(charset or "ascii", "replace") for x, charset in decode_header(name))
    except (LookupError, ValueError):
        return name


def content(part: Message, text: str) -> bytes | None:
    """The file's bytes, or None where the text breaks the rules of its encoding."""
    encoding = str(part.get("Content-Transfer-Encoding", "")).strip().lower()
    data = text.encode("utf-8", "surrogatepass")
    if encoding == "base64":
        try:
            return base64.b64decode(b"".join(data.split()), validate=True)
        except binascii.Error:
            return None
    if encoding == "quoted-printable":
        data = re.sub(rb"=[ \t]*\r?(?:\n|\Z)", b"", data)
        return None if _BAD_ESCAPE.search(data) else re.sub(rb"=([0-9A-Fa-f]{2})", lambda m: bytes.fromhex(m[1].decode()), data)
    return data


def inventory(content_type: str | None, body: str | None) -> list[tuple]:
    """(pos, filename, content_type, bytes, sha256) of each attachment of a message."""
    headers = Message()
    headers["Content-Type"] = content_type or ""
    rows = []
    for pos, (part, text) in enumerate(attached(headers, body or "")):
        data = content(part, text)
        kind = str(part.get("Content-Type", "")).split(";")[0].strip().lower() or "text/plain"
        rows.append((pos, filename(part), kind, None if data is None else len(data), None if data is None else hashlib.sha256(data).hexdigest()))
    return rows


# Ship this module by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

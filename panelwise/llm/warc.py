"""Column expressions for building and parsing WARC 1.1 records (ISO 28500).

A record consists of a head, a payload and a tail. The head is the WARC header plus the HTTP header, if any.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    least,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

BLANK_LINE = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(content: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    hex_chunks = regexp_extract_all(F.sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(digits, _BASE32_DIGITS, _BASE32_ALPHABET)


def build_capture_head(
    capture: Column, original: Column, n_bytes: Column, sha1: Column, date: str
) -> Column:
    """Build a response head if ``capture`` is its payload's ``original``, otherwise a revisit head referring to it.

    Both are structs of ``page_id``, ``url`` and a ``serial`` that distinguishes duplicate rows.
    """
    is_revisit = capture["serial"] != original["serial"]
    http_lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: ",
    ]
    http_header = concat(
        lit("\r\n".join(http_lines)), n_bytes.cast("string"), lit(BLANK_LINE)
    )
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original, date),
        "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
        "WARC-Refers-To-Date": lit(date),
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture, date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _sanitize_target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + when(is_revisit, 0).otherwise(n_bytes),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(BLANK_LINE), http_header
    ).cast("binary")


def extract_header(record: Column | str) -> Column:
    """Extract the WARC header from a record or head, decoded as ISO-8859-1 (one character per byte)."""
    return substring_index(decode(record, "ISO-8859-1"), BLANK_LINE, 1)


def extract_header_field(header: Column | str, name: str) -> Column:
    """Return the value of a header field, or null if it is missing."""
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def split_record(record: Column | str) -> dict[str, Column]:
    """Split a record into ``head``, ``payload`` and ``tail``. The split is lossless, even for malformed input."""
    text = decode(record, "ISO-8859-1")
    size = length(record)
    is_http = extract_header(record).rlike(
        r"(?i)\r\nContent-Type:[ \t]*application/http"
    )
    headers = when(is_http, substring_index(text, BLANK_LINE, 2)).otherwise(
        extract_header(record)
    )
    head_size = least(length(headers) + len(BLANK_LINE), size)
    has_tail = text.endswith(BLANK_LINE) & (size - head_size >= len(BLANK_LINE))
    tail_size = when(has_tail, len(BLANK_LINE)).otherwise(0)
    return {
        "head": substring(record, 1, head_size),
        "payload": substring(record, head_size + 1, size - head_size - tail_size),
        "tail": substring(record, size - tail_size + 1, tail_size),
    }


def _record_id(capture: Column, date: str) -> Column:
    """Derive a deterministic UUIDv8 from a hash of the capture."""
    digest = md5(
        concat_ws(" ", lit(date), capture["serial"], capture["page_id"], capture["url"])
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _sanitize_target_uri(url: Column) -> Column:
    """Percent-encode tabs, line breaks and spaces in a URL to prevent header injection."""
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))

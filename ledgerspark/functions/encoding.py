"""Base64 and charset conversion helpers. Undecodable input never raises an error.

*Octets* are bytes represented as Latin-1 text, one character per byte, so that string functions can
split a message before the charset of each part is known.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    base64,
    coalesce,
    decode,
    encode,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    translate,
    try_reflect,
    try_validate_utf8,
    unbase64,
    when,
)

# The JVM matches an enumerated regex character class faster than one that uses ranges.
_ALPHANUMERIC = string.ascii_letters + string.digits
# Well-formed UTF-8 sequences, as defined by RFC 3629.
_UTF8_SEQUENCE_PATTERN = (
    r"[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]"
    r"|(?:\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f])[\x80-\xbf]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf]{2}"
)
# Truncated UTF-8 sequences of at least two bytes.
_TRUNCATED_UTF8_PATTERN = (
    r"\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf]?"
)
_LATIN_1 = "ISO-8859-1"


def from_base64url(text: Column) -> Column:
    """Decode base64url with optional padding to bytes. Return null for invalid input."""
    remainder = octet_length(text) % 4
    has_valid_length = (remainder == 0) | ((remainder > 1) & ~text.endswith("="))
    standard_base64 = _replace_all(_replace_all(text, "-", "+"), "_", "/")
    return when(
        has_valid_length & text.rlike(rf"\A[{_ALPHANUMERIC}_-]*=?=?\z"),
        unbase64(standard_base64),
    )


def from_base64(text: Column) -> Column:
    """Decode standard, padded base64 to bytes. Return null for invalid input."""
    has_valid_length = octet_length(text) % 4 == 0
    return when(
        has_valid_length & text.rlike(rf"\A[{_ALPHANUMERIC}+/]*=?=?\z"), unbase64(text)
    )


def to_base64(data: Column) -> Column:
    """Encode bytes as padded base64 without line breaks."""
    return replace(base64(data), lit("\r\n"), lit(""))


def to_base64url(data: Column) -> Column:
    """Encode bytes as padded base64url without line breaks."""
    return _replace_all(_replace_all(to_base64(data), r"\+", "-"), "/", "_")


def _replace_all(text: Column, pattern: str, replacement: str) -> Column:
    # Splitting on a single character uses the JVM's vectorised search; replace() compares byte by byte.
    return array_join(split(text, pattern), replacement)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8. Return null for invalid input."""
    return try_validate_utf8(data.cast("string"))


def to_octets(data: Column) -> Column:
    """Convert bytes to a string with one character per byte."""
    return decode(data, _LATIN_1)


def decode_ascii(octets: Column) -> Column:
    """Decode octets as ASCII, replacing each non-ASCII byte with U+FFFD."""
    return regexp_replace(octets, r"[\x80-\xff]", "\ufffd")


def decode_with_charset(octets: Column, charset: Column) -> Column:
    """Decode octets using a lower-case ``charset`` name, falling back to ASCII if it is empty or unknown.

    Each truncated UTF-8 sequence or other undecodable byte is replaced with a single U+FFFD.
    """
    # The JVM recognises some charset names, such as "latin-1", only with the punctuation removed.
    decode_attempts = [
        _decode_with_jvm_charset(octets, name)
        for name in (charset, translate(charset, "-_", ""))
    ]
    return (
        when(charset.isin("utf-8", "utf8"), _decode_utf8_lenient(octets))
        .when(charset == "iso-8859-1", octets)
        .when(charset.isin("", "us-ascii"), decode_ascii(octets))
        .otherwise(coalesce(*decode_attempts, decode_ascii(octets)))
    )


def _decode_utf8_lenient(octets: Column) -> Column:
    replacement = "\ufffd".encode().decode("latin-1")
    invalid_sequence_pattern = (
        rf"\G((?:{_UTF8_SEQUENCE_PATTERN})*+)(?:{_TRUNCATED_UTF8_PATTERN}|[\x80-\xff])"
    )
    repaired = regexp_replace(octets, invalid_sequence_pattern, "$1" + replacement)
    return coalesce(
        decode_utf8(encode(octets, _LATIN_1)), decode_utf8(encode(repaired, _LATIN_1))
    )


def _decode_with_jvm_charset(octets: Column, charset: Column) -> Column:
    # Spark's decode() supports only seven charsets and raises on invalid bytes. The JDK's URLDecoder
    # supports all JVM charsets and replaces invalid bytes, so these rare messages need no Python UDF.
    percent_encoded = regexp_replace(F.hex(encode(octets, _LATIN_1)), "..", "%$0")
    return try_reflect(
        lit("java.net.URLDecoder"), lit("decode"), percent_encoded, charset
    )

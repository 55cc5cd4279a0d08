"""Parse and build RFC 822 messages. The parsing functions take octets (see ``encoding``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from ledgerspark.functions.binding import let
from ledgerspark.functions.encoding import decode_ascii, decode_with_charset, to_base64
from ledgerspark.functions.patterns import extract_first_match, escape_regex
from ledgerspark.functions.text import ascii_lower

# Lines end in LF or CRLF. Possessive quantifiers let the JVM match a header block of any
# length without recursion.
_HEADER_LINE_PATTERN = r"(?:[ \t]|[!-9;-~]*+:|From )(?d:.*)\n?+"
_FOLDED_VALUE_PATTERN = r"[ \t]*+([^\r\n]*+(?:\r?\n[ \t][^\r\n]*+)*+)"
_MAIN_TYPE_PATTERN = r"\A\s*+([^/;]*+)/[^/;]*+(?:;|\z)"


def subject(message: Column) -> Column:
    """Extract the first Subject header without unfolding lines or decoding encoded words."""
    return decode_ascii(
        extract_first_match(
            message,
            f"{_preceding_headers_pattern('subject')}(?i:subject):{_FOLDED_VALUE_PATTERN}",
        )
    )


def body_text(message: Column) -> Column:
    """Extract the body of a text message, or concatenate a multipart's top-level text parts in order.

    Nested multiparts and non-text attachments are skipped, and transfer encodings are not decoded.
    """
    decoded_parts = transform(
        let(_parse_entity(message), _get_child_parts), _decode_text_entity
    )
    return when(message.isNotNull(), array_join(decoded_parts, ""))


def build_plain_text_message(
    sender: Column, recipient: Column, subject_text: Column, body: Column
) -> Column:
    """Build a complete plain text message.

    The subject and body are base64-encoded to preserve Unicode and to prevent header injection
    through a line break in a merchant name.
    """
    # Nine characters are at most 36 bytes, which keeps each line within RFC 2047's 76-character limit.
    encoded_words = transform(
        regexp_extract_all(subject_text, lit("(?s).{1,9}"), 0),
        lambda chunk: format_string("=?utf-8?b?%s?=", to_base64(chunk.cast("binary"))),
    )
    return format_string(
        "From: %s\r\nTo: %s\r\nSubject: %s\r\nMIME-Version: 1.0\r\n"
        'Content-Type: text/plain; charset="utf-8"\r\nContent-Transfer-Encoding: base64\r\n\r\n%s',
        translate(sender, "\r\n", ""),
        translate(recipient, "\r\n", ""),
        array_join(encoded_words, "\r\n "),
        regexp_replace(to_base64(body.cast("binary")), ".{1,76}", "$0\r\n"),
    )


def _preceding_headers_pattern(name: str) -> str:
    """Build a regex that matches the header lines before the first ``name`` header."""
    return rf"\A(?:(?!(?i:{name}):){_HEADER_LINE_PATTERN})*+"


def _extract_parameter(content_type: Column, name: str) -> Column:
    return regexp_extract(
        content_type, rf'(?i);\s*+{name}\s*+=\s*+"?+((?<=")[^"]*+|[^;\s]*+)', 1
    )


def _parse_entity(octets: Column) -> Column:
    """Parse a message or MIME part into a struct of ``content_type`` and ``content``."""
    # regexp_extract() caches its compiled pattern, whereas split() would recompile it for every part.
    content_type_pattern = f"{_preceding_headers_pattern('content-type')}(?i:content-type):{_FOLDED_VALUE_PATTERN}"
    return struct(
        regexp_extract(octets, content_type_pattern, 1).alias("content_type"),
        regexp_extract(
            octets, rf"\A(?:{_HEADER_LINE_PATTERN})*+\r?\n?((?s:.*))", 1
        ).alias("content"),
    )


def _get_main_type(entity: Column) -> Column:
    return coalesce(
        ascii_lower(extract_first_match(entity["content_type"], _MAIN_TYPE_PATTERN)),
        lit("text"),
    )


def _get_child_parts(entity: Column) -> Column:
    """Return the child parts of a multipart. Any other entity is returned as a single-element array."""
    children = let(
        _extract_parameter(entity["content_type"], "boundary"),
        lambda boundary: when(
            boundary != "",
            transform(_split_on_boundary(entity["content"], boundary), _parse_entity),
        ),
    )
    return coalesce(
        when(_get_main_type(entity) == "multipart", children), array(entity)
    )


def _split_on_boundary(content: Column, boundary: Column) -> Column:
    """Split multipart content on its boundary lines, dropping the preamble and epilogue."""
    # A literal prefix lets the regex search skip ahead, so the optional CR is stripped after splitting.
    prefix_pattern = escape_regex(concat(lit("\n--"), boundary))
    close_delimiter, delimiter = (
        concat(prefix_pattern, lit(rf"{suffix}[ \t]*+\r?+(?=\n|\z)"))
        for suffix in ("--", "")
    )
    # Treat a message truncated at a line break as if the closing boundary followed.
    fallback_close = when(content.endswith("\n"), format_string("--%s--", boundary))
    body = get(
        split(
            concat_ws("", lit("\n"), content, fallback_close), close_delimiter, lit(2)
        ),
        0,
    )
    return transform(
        F.filter(split(body, delimiter), lambda _, index: index > 0),
        lambda part: substring(
            part, 2, length(part) - 1 - part.endswith("\r").cast("int")
        ),
    )


def _decode_text_entity(entity: Column) -> Column:
    charset = ascii_lower(_extract_parameter(entity["content_type"], "charset"))
    return when(
        _get_main_type(entity) == "text",
        let(charset, lambda name: decode_with_charset(entity["content"], name)),
    )

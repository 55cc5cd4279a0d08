"""Regular expression helpers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

# Patterns for an unterminated quoted CSV field and for a complete CSV field.
CSV_UNCLOSED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = f'(?:{CSV_UNCLOSED_FIELD_PATTERN}"|(?!")[^,]*+)'

_UNCAPTURED_WILDCARD_PATTERN = re.compile(r"(?<!\()\.\*\?")
_CAPTURED_WILDCARD_PATTERN = re.compile(r"(?:\\s\*)?\(\.[*+]\?\)(?:\\s\*)?")
_LAZY_CAPTURE_GROUP = "(.*?)"


def extract_first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Return null for no match and "" for an empty group."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def extract_fail_fast(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract like ``extract_first_match`` for an ``A.*?B.*?C`` pattern, avoiding catastrophic backtracking.

    If the rest cannot match after the first ``A``, it cannot match after a later one, so each wildcard
    can be wrapped in an atomic group. Otherwise, a mail with many table cells and one missing field
    takes time cubic in its length. Character classes are Unicode-aware, and a dot matches line breaks.
    """
    prefix, *segments = _UNCAPTURED_WILDCARD_PATTERN.split(pattern)
    suffix = "".join(map(_to_atomic_pattern, segments))
    # Making the suffix optional stops the search at the first prefix match; a failed match yields an empty group.
    extracted = get(
        array_remove(
            array(regexp_extract(text, f"(?sU){prefix}(?:{suffix})?", group)), ""
        ),
        0,
    )
    if _LAZY_CAPTURE_GROUP not in pattern:
        return extracted
    has_match = text.rlike(f"(?sU){prefix}") & text.rlike(
        rf"(?sU)\A(?>.*?{prefix}){suffix}"
    )
    return coalesce(extracted, when(has_match, ""))


def _to_atomic_pattern(step: str) -> str:
    """Build an atomic group for the next match of ``step``, looking ahead for any captured wildcard's terminator."""
    prefix, *suffixes = _CAPTURED_WILDCARD_PATTERN.split(step)
    lookahead = f"(?=(?>.*?{prefix}).*?{suffixes[0]})" if suffixes else ""
    return f"{lookahead}(?>.*?{step})"


def escape_regex(text: Column) -> Column:
    """Escape ``text`` so that it matches literally in a regex."""
    return concat(lit(r"\Q"), replace(text, lit(r"\E"), lit(r"\E\\E\Q")), lit(r"\E"))

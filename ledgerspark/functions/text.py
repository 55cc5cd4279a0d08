"""Tokenization, merchant normalization, category lookups and deterministic ids."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract_all,
    sha1,
    substring,
    transform,
    translate,
    unhex,
)

from ledgerspark.domain import CATEGORIES
from ledgerspark.functions.binding import let

# Extracts model features from a description: ``tokens`` or ``tokens_and_pairs``.
FeatureExtractor = Callable[[Column], Column]


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only. Avoids the seconds that ``lower`` spends building Unicode tables in each JVM."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokens(description: Column) -> Column:
    """Tokenize a description: lower-case ASCII letters, remove ASCII punctuation and split on whitespace."""
    cleaned = translate(
        description, string.ascii_uppercase + string.punctuation, string.ascii_lowercase
    )
    return regexp_extract_all(cleaned, lit(r"\S++"), 0)


def tokens_and_pairs(description: Column) -> Column:
    """Return a description's tokens plus its space-joined bigrams, which capture word order."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
        )
        return concat(words, array_compact(bigrams))

    return let(tokens(description), append_bigrams)


def normalize_merchant(description: Column) -> Column:
    """Join a description's tokens with single spaces. Return an empty string if there are no tokens."""
    return array_join(tokens(description), " ")


def class_number(category: Column) -> Column:
    """Map a category name to its class number. Return null unless the name matches exactly."""
    return nullif(array_position(_category_names(), category).cast("int"), lit(0)) - 1


def category_name(class_num: Column) -> Column:
    """Map a class number to its category name. Return null if the number is out of range."""
    return get(_category_names(), class_num)


def _category_names() -> Column:
    return lit(list(CATEGORIES))


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_DNS) -> Column:
    """Generate a name-based version 5 UUID (RFC 4122) as a lower-case, hyphenated string."""

    def format_uuid(digest: Column) -> Column:
        variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
        return concat_ws(
            "-",
            substring(digest, 1, 8),
            substring(digest, 9, 4),
            concat(lit("5"), substring(digest, 14, 3)),
            concat(variant, substring(digest, 18, 3)),
            substring(digest, 21, 12),
        )

    return let(
        sha1(concat(unhex(lit(namespace.hex)), name.cast("binary"))), format_uuid
    )


def in_reverse_order(text: Column) -> Column:
    """Build a descending sort key for strings, for mixing sort directions inside ``max_by``."""
    return concat(
        translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), lit("G")
    )

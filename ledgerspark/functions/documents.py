"""Strict parsing and lossless serialization of JSON objects.

A struct cannot distinguish a missing key from a null value, so objects are parsed as string maps: strings
are unescaped, other values are returned as JSON text, and an explicit null is a key with a null value.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    element_at,
    from_json,
    get,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    negative,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)

from ledgerspark.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR_VALUE_PATTERN = rf'\s*+:\s*+(?:{_JSON_STRING_PATTERN}|[^\s,"{{\[]++)\s*+'
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:[\d.E-]++|true|false)\z)'
_MAYBE_NUMERIC_PATTERN = (
    r'\A(?:[\[{]|"?-?(?:Infinity"?|\d++(?:\.\d++)?(?:E[+-]?\d++)?)\z)'
)
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)([\d.eE+-]++)'


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a struct or map of ``data_type``. Return null unless it is exactly one JSON object."""
    # from_json ignores trailing content after the first value. Wrapping the input makes that a parse error,
    # and the wrapper ends with a hash of the input so that the input cannot forge the end of the wrapper.
    checksum = xxhash64(text)
    wrapped = concat(
        lit('{"items":['), text, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    return let(
        from_json(
            wrapped,
            f"items array<{data_type}>, seal bigint, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: when(
            (parsed["seal"] == checksum)
            & isnull(parsed["corrupt"])
            & (size(parsed["items"]) == 1),
            get(parsed["items"], 0),
        ),
    )


def members(text: Column, value_type: str = "string") -> Column:
    """Parse a JSON object into a map in document order. Return null for any other input.

    A duplicate key keeps its first position and its last value.
    """
    return let(parse_json_object(text, f"map<string,{value_type}>"), _deduplicate_keys)


def _deduplicate_keys(written: Column) -> Column:
    distinct_keys = array_distinct(map_keys(written))

    def get_last_value(key: Column) -> Column:
        position_from_end = array_position(reverse(map_keys(written)), key)
        return element_at(map_values(written), negative(position_from_end).cast("int"))

    deduplicated = map_from_arrays(
        distinct_keys, transform(distinct_keys, get_last_value)
    )
    return when(size(distinct_keys) < size(written), deduplicated).otherwise(written)


def get_string_field(text: Column, parsed: Column, key: str) -> Column:
    """Return the value of ``key`` if it is a JSON string. ``parsed`` is the ``members`` map of ``text``.

    The text is reparsed only in the rare case where the value's type is ambiguous.
    """
    value = parsed[key]
    is_string = schema_of_variant(_get_typed_field(text, key)) == "STRING"
    return when(
        when(value.rlike(_MAYBE_NON_STRING_PATTERN), is_string).otherwise(True), value
    )


def get_number_field(text: Column, key: str) -> Column:
    """Return the value of ``key`` as a double if it is a JSON number."""
    return let(
        _get_typed_field(text, key),
        lambda value: when(
            schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
            value.try_cast("double"),
        ),
    )


def get_string_at_path(text: Column, *path: str) -> Column:
    """Return the value at a nested key path if the path exists and the value is a JSON string."""
    return let(
        _get_typed_field(text, *path),
        lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
    )


def _get_typed_field(text: Column, *path: str) -> Column:
    schema = "".join(f"struct<`{key}`:" for key in path) + "variant" + " >" * len(path)
    value = from_json(text, schema)
    for key in path:
        value = value[key]
    return value


def members_as_written(text: Column, except_for: Collection[str] = ()) -> Column:
    """Parse an object like ``members``, preserving the original number formatting (35.00, not 35.0)."""
    return parse_preserving_numbers(text, members, except_for)


def valid_members_as_written(text: Column) -> Column:
    """Parse like ``members_as_written`` in a single pass. ``text`` must be a valid JSON object."""
    return _parse_with_marked_numbers(text, members)


def parse_preserving_numbers(
    text: Column, parse: Callable[[Column], Column], except_for: Collection[str] = ()
) -> Column:
    """Parse JSON into a string map using ``parse``, preserving the original number formatting.

    The parser normalizes numbers and drops digits, so if any value may contain a number, the JSON is reparsed
    with its numbers quoted and wrapped in markers. Keys in ``except_for`` do not trigger a reparse.
    """

    def may_contain_number(key: Column, value: Column) -> Column:
        return ~key.isin(list(except_for)) & value.rlike(_MAYBE_NUMERIC_PATTERN)

    def reparse_if_needed(values: Column) -> Column:
        needs_reparse = size(map_filter(values, may_contain_number)) > 0
        return when(needs_reparse, _parse_with_marked_numbers(text, parse)).otherwise(
            values
        )

    return let(parse(text), reparse_if_needed)


def _parse_with_marked_numbers(
    text: Column, parse: Callable[[Column], Column]
) -> Column:
    def parse_with_markers(text_hash: Column) -> Column:
        start_marker, end_marker = (
            concat(lit(bracket), text_hash, lit(bracket)) for bracket in "<>"
        )
        replacement = concat(lit('$1"'), start_marker, lit("$2"), end_marker, lit('"'))

        def strip_markers(_key: Column, value: Column) -> Column:
            stripped = value
            for marker in (
                concat(lit('"'), start_marker),
                concat(end_marker, lit('"')),
                start_marker,
                end_marker,
            ):
                stripped = replace(stripped, marker)
            return when(value.contains(text_hash), stripped).otherwise(value)

        return transform_values(
            let(regexp_replace(text, _NEXT_NUMBER_PATTERN, replacement), parse),
            strip_markers,
        )

    # The markers include a hash of the input to avoid colliding with its content.
    return let(xxhash64(text).cast("string"), parse_with_markers)


def to_json_object(**values: Column) -> Column:
    """Serialize columns as a single-line JSON object, including null fields."""
    fields = struct(*[value.alias(key) for key, value in values.items()])
    return to_json(fields, {"ignoreNullFields": "false"})


def set_json_fields(text: Column, **values: Column) -> Column:
    """Set fields in a non-empty JSON object, preserving all other fields verbatim.

    New fields are appended. Existing fields with the same keys are removed up to the first nested value;
    any after that remain in the text and are overridden by the appended fields.
    """
    key_pattern = '"(?:' + "|".join(values) + ')"'
    existing_fields = concat(lit(","), regexp_extract(text, r"(?s)\{(.*)\}", 1))
    skip_pattern = (
        rf"(?:,\s*+(?!{key_pattern}){_JSON_STRING_PATTERN}{_SCALAR_VALUE_PATTERN})*+"
    )
    retained_fields = regexp_replace(
        existing_fields,
        rf"\G({skip_pattern}),\s*+{key_pattern}{_SCALAR_VALUE_PATTERN}",
        "$1",
    )
    merged_fields = concat(
        retained_fields, lit(","), substr(to_json_object(**values), lit(2))
    )
    return concat(lit("{"), substr(merged_fields, lit(2)))

"""Decode and validate the push notification envelopes that trigger jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, map_contains_key, nvl2, when

from ledgerspark.domain import ENDPOINT_CORRECTION, ENDPOINT_MANUAL
from ledgerspark.functions.binding import compute_once, let, cached_column_expr
from ledgerspark.functions.documents import parse_json_object, get_string_at_path
from ledgerspark.functions.encoding import from_base64, decode_utf8

# Matches a blank payload or a falsy JSON value: null, false, zero, or an empty object, array or string.
_EMPTY_PAYLOAD_PATTERN = (
    r'(?U)\A\s*+(null|false|-?0(\.0++)?([eE][+-]?[0-9]++)?|\{\s*+\}|\[\s*+\]|"")?\s*+\z'
)


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add each envelope's ``status`` and, if that is "ok", its ``form_id`` or its ``data_text``.

    Form endpoints require a form id; all others require base64-encoded UTF-8 text.
    """
    body = col("body")
    is_form_endpoint = col("endpoint").isin(ENDPOINT_MANUAL, ENDPOINT_CORRECTION)
    parsed = compute_once(
        envelopes,
        _has_message=map_contains_key(
            parse_json_object(body, "map<string,string>"), "message"
        ),
        _content=when(
            is_form_endpoint, cached_column_expr(_extract_form_id, "body")
        ).otherwise(cached_column_expr(_decode_data_text, "body")),
    )
    has_message = col("_has_message")
    content = col("_content")
    status = (
        when(has_message, nvl2(content, lit("ok"), lit("bad_content")))
        .when(isnull(body) | body.rlike(_EMPTY_PAYLOAD_PATTERN), "no_message")
        .otherwise("invalid_format")
    )
    return parsed.withColumns(
        {
            "status": status,
            "form_id": when(has_message & is_form_endpoint, content),
            "data_text": when(has_message & ~is_form_endpoint, content),
        }
    ).drop("_has_message", "_content")


def get_invalid_envelopes(decoded: DataFrame) -> DataFrame:
    """Return the envelopes that failed validation and cannot trigger a job, with their raw body."""
    return decoded.where("status != 'ok'").select(
        "request_id", "endpoint", "arrived_at", "status", "body"
    )


def _extract_form_id(body: Column) -> Column:
    return let(
        get_string_at_path(body, "message", "attributes", "formId"),
        lambda form_id: when(form_id != "", form_id),
    )


def _decode_data_text(body: Column) -> Column:
    return let(
        get_string_at_path(body, "message", "data"),
        lambda encoded: decode_utf8(from_base64(encoded)),
    )

"""Query forms and their responses, and parse the answers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    get,
    get_json_object,
    map_values,
    max_by,
    posexplode,
    struct,
    transform_values,
    try_variant_get,
)

from ledgerspark.functions.documents import members, parse_preserving_numbers
from ledgerspark.functions.text import in_reverse_order
from ledgerspark.functions.times import time_literal

_ANSWER_VALUE_PATH = "$.textAnswers.answers[0].value"


def recency_key() -> Column:
    """Return a sort key that is greatest for the latest response.

    Timestamps are compared as the raw strings from the form service. Ties go to the response that is
    listed first.
    """
    return struct(
        "last_submitted",
        bitwise_not("list_pos").alias("listed_early"),
        in_reverse_order(col("response_id")).alias("named_early"),
    )


def answer_values(answers: Column) -> Column:
    """Parse a response's JSON into a map from each question to its first text value, in document order."""
    return parse_preserving_numbers(answers, _parse_answer_values)


def _parse_answer_values(answers: Column) -> Column:
    from_variant = transform_values(
        members(answers, "variant"),
        lambda _, v: try_variant_get(v, _ANSWER_VALUE_PATH, "string"),
    )
    # Variants do not allow duplicate keys, so the rare answer that has them is read from the JSON string.
    from_text = transform_values(
        members(answers), lambda _, v: get_json_object(v, _ANSWER_VALUE_PATH)
    )
    return coalesce(from_variant, from_text)


def first_answer(answers: Column) -> Column:
    """Return the value of the first answer in a response, regardless of the question."""
    return get(map_values(answer_values(answers)), 0)


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return each form's latest response and its count of distinct ``responses``."""
    latest = max_by(struct("response_id", "last_submitted", "answers"), recency_key())
    return (
        responses.groupBy("form_id")
        .agg(latest.alias("latest"), count_distinct("response_id").alias("responses"))
        .select("form_id", "latest.*", "responses")
    )


def flatten_answers(responses: DataFrame) -> DataFrame:
    """Explode answers into one row per response and question, with the answer's 1-based position."""
    answers = posexplode(answer_values(col("answers"))).alias(
        "index", "question_id", "answer_value"
    )
    return (
        responses.select("response_id", "form_id", answers)
        .selectExpr(
            "response_id",
            "question_id",
            "form_id",
            "index + 1 AS answer_pos",
            "answer_value",
        )
        .distinct()
    )


def search_files(
    files: DataFrame,
    mime_type: str | None = None,
    file_name: str | None = None,
    created_before: datetime | None = None,
) -> DataFrame:
    """Return the files in the catalogue that match all the given filters."""
    if mime_type is not None:
        files = files.where(col("mime_type") == mime_type)
    if file_name is not None:
        files = files.where(col("file_name") == file_name)
    if created_before is not None:
        files = files.where(col("created_at") < time_literal(created_before))
    return files.select("file_id", "file_name", "mime_type", "created_at")

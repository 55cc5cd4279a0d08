"""Build a vocabulary and encode descriptions as sequences of token ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    posexplode_outer,
)

from ledgerspark.functions.text import FeatureExtractor, tokens
from ledgerspark.operators.joins import lookup_join
from ledgerspark.operators.ordered import number_rows
from ledgerspark.schemas import MESSAGE_KEY

PADDING, UNKNOWN, FIRST_TOKEN = 0, 1, 2


def count_token_frequencies(df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` in the descriptions."""
    occurrences = df.select(explode(tokens(col("description"))).alias("token"))
    return occurrences.groupBy("token").agg(count("*").alias("occurrences"))


def build_vocabulary(df: DataFrame) -> DataFrame:
    """Assign an id to each description token by descending frequency, starting after the two reserved ids.

    Both counting and id assignment are distributed, so there is no limit on vocabulary size.
    """
    ranked, _ = number_rows(
        count_token_frequencies(df), [desc("occurrences"), "token"], "rank"
    )
    reserved = df.sparkSession.sql(
        f"VALUES ({PADDING}L, '', 0L), ({UNKNOWN}L, '[UNK]', 0L)"
    )
    return ranked.selectExpr(
        f"rank + {FIRST_TOKEN} AS token_id", "token", "occurrences"
    ).union(reserved)


def encode_sequences(
    df: DataFrame, vocabulary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Encode each description as ``token_ids``, without padding or truncation. Null descriptions yield null.

    ``keys`` must uniquely identify each row, so that each collected list covers a single description.
    The result contains the key columns and ``token_ids``.
    """
    token_struct_sql = f"struct(place, coalesce(token_id, {UNKNOWN}) AS token_id)"
    ordered_ids_sql = f"sort_array(collect_list({token_struct_sql}) FILTER (WHERE token IS NOT NULL)).token_id"
    return (
        _join_token_lookup(df, vocabulary, keys)
        .groupBy(*keys)
        .agg(expr(f"if(bool_or(described), {ordered_ids_sql}, NULL) AS token_ids"))
    )


def unknown_token_rate(messages: DataFrame, token_frequencies: DataFrame) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of deduplicated topic messages.

    ``token_frequencies`` holds the known tokens, as returned by ``count_token_frequencies``.
    """
    dated_messages = messages.where("description IS NOT NULL").selectExpr(
        "*", "date(produced_at) AS produced_on"
    )
    keys = [*MESSAGE_KEY, "produced_on"]
    return (
        _join_token_lookup(dated_messages, token_frequencies, keys)
        .groupBy(keys)
        .agg(expr("count(token) AS length"), expr("count(occurrences) AS known"))
        .groupBy("produced_on")
        .agg(
            expr("count(*) AS messages"),
            expr("sum(length) AS tokens"),
            expr("sum(length - known) AS unknown_tokens"),
            expr("try_divide(sum(length - known), sum(length)) AS unknown_rate"),
            expr("count_if(known = 0) AS blind_messages"),
        )
    )


def explode_tokens(
    df: DataFrame, keys: Sequence[str], features: FeatureExtractor = tokens
) -> DataFrame:
    """Explode each description into one row per ``token``, with its position in ``place``.

    A description without tokens yields one row with both set to null. The ``described`` flag
    distinguishes an empty description from a null one.
    """
    return df.select(
        *keys,
        isnotnull("description").alias("described"),
        posexplode_outer(features(col("description"))).alias("place", "token"),
    )


def _join_token_lookup(
    df: DataFrame, token_lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup_join(explode_tokens(df, keys), token_lookup, ["token"], "left")

"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns the documents table schema and drops any extra columns.

Empty input produces empty output, and text is never truncated. The first stage filters out null or empty
text; later stages retain such rows and produce no shingles, secrets or tokens for them.
Nulls in other columns never cause a row to be dropped. The deduplication stage treats rows that share an id as
one document, keeping or dropping them together, and never treats a row with a null id as a duplicate.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from ledgerspark.llm import bpe, jaccard, language, mixing, secrets
from ledgerspark.llm.queries import REST_WEIGHT, SOURCE_WEIGHTS, read_table
from ledgerspark.session import get_session
from ledgerspark.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# An even mix of two languages scores about 0.5, and an unknown script scores lower.
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or a low language score, and fill in missing ``lang`` values.

    The model is trained on documents that have a ``lang``. If there are none, every text containing a letter is kept.
    """
    model = language.train_language_model(docs)
    if not model.families:
        return docs.where(col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    accepted_df = language.identify_languages(docs, model).where(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret. No documents are dropped, and those without secrets are unchanged."""
    redacted_df = secrets.scan_secrets(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "text", secrets.redact(col("text"), col("secrets"))
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle. Upsampled copies keep their id."""
    return mixing.mix_sources(
        docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS, REST_WEIGHT
    ).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute ``token_ids`` and ``n_tokens`` per row. ``round_trip`` is true if the ids decode to the original text."""
    encoded_df = bpe.encode_documents(docs, bpe.Tokenizer.load(spark), decode=True)
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "--inputs", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()

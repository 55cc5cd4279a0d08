"""Predefined queries that run each operator over its full input table with production settings.

For operators with large outputs, the query returns counts and digests that can be compared across runs.
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
)

from ledgerspark.llm import (
    bpe,
    embedding_dedup,
    jaccard,
    language,
    mixing,
    pivot_search,
    secrets,
    sharding,
    urls,
)
from ledgerspark.llm.arrays import flatten, offsets
from ledgerspark.llm.chat import format_chats
from ledgerspark.llm.chat_readback import compute_conversation_digests
from ledgerspark.llm.columns import all_finite
from ledgerspark.sources.scratch import new_shared_folder

# Training mix weights by character count: three named sources, and one weight for all others combined.
SOURCE_WEIGHTS = {"src0": 0.2, "src1": 0.1, "src2": 0.1}
REST_WEIGHT = 0.6
SHARDS = range(64)
URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the documents, embeddings, pages or conversations table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled training mix, with one row per document copy."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, REST_WEIGHT
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 0.8 Jaccard similarity on 5-word shingles."""
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format the conversations and compute digests of the turns and loss text read back from their windows."""
    tokenizer = bpe.Tokenizer.load(conversations.sparkSession)
    return compute_conversation_digests(
        format_chats(conversations, lambda text: size(tokenizer.encode(text)))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, quantized in steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings").where(
        all_finite(col("embedding"))
    )
    quantized_embedding = transform(
        "embedding", lambda x: floor(256 * x.cast("double"))
    )
    quantized_df = embeddings.select("vec_id", quantized_embedding.alias("embedding"))
    return pivot_search.top_k(
        pivot_search.build_pivot_index(quantized_df),
        quantized_df.where("vec_id % 50 = 0"),
        k=5,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and read them back with their slot and shard assignments."""
    folder = new_shared_folder(spark, "shards")
    folder.remove_at_exit()
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    )
    return sharding.write_shards(sharded_df, f"{folder.path}/documents")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language.train_language_model(documents.where("NOT held_out"))
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster within its label, at 0.93 cosine similarity."""
    return embedding_dedup.deduplicate_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus ``spans`` of strong and linked weak ones."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secrets.scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[count_findings(detector.kind) for detector in secrets.STRONG_DETECTORS],
        sha2(
            format_spans(F.filter("secrets", lambda finding: ~finding["weak"])), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(token_lists: pa.Array) -> pa.Array:
        ids, lengths = flatten(token_lists)
        spans = pairwise(offsets(lengths).tolist())
        return pa.array(
            [
                hashlib.sha256(ids[start:end].astype("<u4")).hexdigest()
                for start, end in spans
            ]
        )

    documents = read_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        documents, bpe.Tokenizer.load(spark), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best matching rule and verdict. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.filter_urls(pages, urls.build_rule_table(spark, URL_RULES)).drop("url")

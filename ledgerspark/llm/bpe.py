"""Byte-level BPE encoding (using merge replay) and decoding.

Encoding is vectorized rather than done word by word. Each task splits its partition into shards of a few
megabytes, concatenates each shard's distinct words, and applies the vocabulary's merges to all of them at
once (``merge_replay``). The token ids are then mapped back to each occurrence of the word. A word's ids
depend only on the word itself, so the result matches a single pass over the whole corpus without a shuffle.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size

from ledgerspark.llm.arrays import (
    slice_by_bytes,
    flatten,
    limit_arrow_batch_size,
    offsets,
    to_list_array,
    slice_by_weight,
)
from ledgerspark.llm.merge_replay import MergeTable, apply_merges

# Pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 8 * 2**20
_DECODE_BATCH_SIZE = 2**19
# Letters and numbers added after Unicode 16. tiktoken does not recognize them, so they are split as
# symbols regardless of which version of the regex package is installed on the executor.
_NEWER_UNICODE_PATTERN = (
    r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
    r"\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    r"\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)


class Tokenizer:
    """A byte-level BPE tokenizer defined by a vocabulary and a pre-tokenization pattern. Token ids are merge ranks."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        limit_arrow_batch_size(spark)
        self._pattern = pattern
        self._table = spark.sparkContext.broadcast(tuple(MergeTable.of(ranks)))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        filename: str = "byte_bpe_50k.tiktoken",
        directory: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "Tokenizer":
        """Load a rank file (one base64 token and its rank per line) from ``directory``, defaulting to TOKENIZER_DIR.

        The file is only needed on the driver.
        """
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )

    def encode(self, text: Column | str, shard_bytes: int = SHARD_BYTES) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array."""
        return self._encoder("array<int>", lambda ids, _: ids, shard_bytes)(
            coalesce(text, lit(""))
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single Python worker, returning a struct of ``ids`` and ``decoded`` bytes."""

        def with_decoded(ids: pa.Array, vocab: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [ids, _decode(ids, vocab)], ["ids", "decoded"]
            )

        return self._encoder(
            "ids array<int>, decoded binary", with_decoded, SHARD_BYTES
        )(coalesce(text, lit("")))

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to bytes. The result is null if the array is null or contains a null or unknown id.

        Returns bytes rather than a string because a slice of token ids may end inside a multi-byte character.
        """
        broadcast_table = self._table

        @arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return _decode(id_lists, MergeTable(*broadcast_table.value).tokens)

        return decode_ids(ids)

    def _encoder(
        self, return_type: str, postprocess: Callable, shard_bytes: int
    ) -> Callable[[Column], Column]:
        """Build a UDF that encodes a text column and yields ``postprocess(ids, vocab)`` for each shard."""
        broadcast_table = self._table
        pattern = self._pattern

        @arrow_udf(return_type)
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merges = MergeTable(*broadcast_table.value)
            pretokenize = _build_pretokenizer(pattern)
            for texts in batches:
                for shard in slice_by_bytes(texts, shard_bytes):
                    yield postprocess(
                        _encode_shard(texts[shard], pretokenize, merges), merges.tokens
                    )

        return encode_texts


def encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens``, plus the ``decoded`` bytes if ``decode`` is set.

    Every row is kept and encoded independently, so duplicate rows and nulls in other columns have no effect.
    Null or empty text yields no tokens, and empty input yields empty output. Input columns with the same
    name as an output column are overwritten.
    """
    if decode:
        round_tripped = documents.withColumn("decoded", tokenizer.round_trip("text"))
        encoded = round_tripped.withColumns(
            {"token_ids": col("decoded.ids"), "decoded": col("decoded.decoded")}
        )
    else:
        encoded = documents.withColumn("token_ids", tokenizer.encode("text"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    default_re = regex.compile(pattern)
    newer_unicode_re = re.compile(_NEWER_UNICODE_PATTERN)
    pinned_re = regex.compile(
        re.sub(
            r"\\p\{[LN]\w?}",
            lambda match: f"[{match[0]}--{_NEWER_UNICODE_PATTERN}]",
            pattern,
        ),
        regex.V1,
    )

    def pretokenize(text: str) -> list[str]:
        is_latin_1 = len(text.encode("latin-1", "ignore")) == len(text)
        return (
            default_re if is_latin_1 or not newer_unicode_re.search(text) else pinned_re
        ).findall(text, concurrent=False)

    return pretokenize


def _encode_shard(
    texts: pa.Array, pretokenize: Callable[[str], list[str]], merges: MergeTable
) -> pa.ListArray:
    words_per_text = [
        pa.array(pretokenize(text.as_py()), pa.binary()) for text in texts
    ]
    words = pa.concat_arrays(words_per_text).dictionary_encode()
    ids_per_word = to_list_array(*apply_merges(words.dictionary, merges)).take(
        words.indices
    )
    text_offsets = offsets(np.fromiter(map(len, words_per_text), np.int64))
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(text_offsets), ids_per_word.values
    )


def _decode(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    row_slices = slice_by_weight(
        pc.list_value_length(id_lists).fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
    )
    return pa.concat_arrays(
        [_decode_batch(id_lists[row_slice], vocab) for row_slice in row_slices]
    )


def _decode_batch(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    ids, lengths = flatten(id_lists)
    in_range = (ids >= 0) & (ids < len(vocab))
    token_bytes = vocab.take(
        pa.array(np.where(in_range, ids, 0).astype(np.int32), mask=~in_range)
    )
    return pc.if_else(
        id_lists.is_valid(),
        pc.binary_join(to_list_array(token_bytes, lengths), b""),
        None,
    )

"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from ledgerspark.llm import queries
from ledgerspark.llm.arrays import to_list_array
from ledgerspark.llm.bpe import SPLIT_PATTERN, Tokenizer, encode_documents
from ledgerspark.llm.merge_replay import MergeTable, apply_merges
from tests.llm.support import TEXTS_SCHEMA, plan, table, with_placeholder_columns
from tests.support import tuples

BYTES = [bytes([byte]) for byte in range(256)]


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def load_ranks(name="byte_bpe_50k.tiktoken"):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.mark.parametrize("seed", range(20))
def test_apply_merges_matches_tiktoken_for_arbitrary_rank_order(seed):
    rng = random.Random(seed)

    def make_random_word(max_length):
        return "".join(rng.choices("aab", k=rng.randint(2, max_length)))

    tokens = list(dict.fromkeys(make_random_word(6).encode() for _ in range(40)))
    ranks = {token: rank for rank, token in enumerate(BYTES + tokens)}
    words = [make_random_word(30) for _ in range(200)]
    actual = to_list_array(
        *apply_merges(pa.array(words, pa.binary()), MergeTable.of(ranks))
    )
    assert actual.to_pylist() == list(map(build_tiktoken_encoder(ranks), words))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85  　﻿\x00'sSdé漢😀٣²7.-",
        "  ",
        "'ll",
        " the",
        "é",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(500)]
    texts += [
        "a" * 20_001,
        "ab" * 5000,
        " " * 5000 + "x",
        "=" * 9999,
        "The quick fox. " * 100_000,
    ]
    tokenizer = Tokenizer.load(spark, name)
    tiktoken_encode = build_tiktoken_encoder(load_ranks(name))
    encoded_df = table(spark, enumerate(texts), TEXTS_SCHEMA).withColumn(
        "ids", tokenizer.encode("text", shard_bytes=3000)
    )
    actual = tuples(encoded_df, "doc_id", "ids", tokenizer.decode("ids"))
    assert actual == [
        (doc_id, tiktoken_encode(text), text.encode())
        for doc_id, text in enumerate(texts)
    ]


def test_splitting_matches_tiktoken_for_first_four_unicode_planes(spark, tokenizer):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{char}'s{char}1 {char}  {char}" for char in characters[start::64])
        for start in range(64)
    ]
    actual = tuples(
        table(spark, enumerate(texts), TEXTS_SCHEMA), "doc_id", tokenizer.encode("text")
    )
    tiktoken_encode = build_tiktoken_encoder(load_ranks())
    assert [
        doc_id for doc_id, ids in actual if ids != tiktoken_encode(texts[doc_id])
    ] == []


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    id_lists = [[15496, 995], [], None, [15496, None], [-1], [50256], [127]]
    decoded = tuples(
        table(spark, enumerate(id_lists), "n int, ids array<int>", 1),
        "n",
        tokenizer.decode("ids"),
    )
    assert [text for _, text in decoded] == [
        b"Hello world",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_encode_documents_handles_edge_case_rows_and_column_name_collisions(
    spark, tokenizer
):
    rows = [(None, "Hello"), (1, "Hello"), (1, "Hello"), (2, None), (3, "")]
    documents_df = with_placeholder_columns(
        table(spark, rows, TEXTS_SCHEMA, 8), "token_ids", "n_tokens"
    )
    actual = tuples(encode_documents(documents_df, tokenizer).drop("text"))
    assert actual == [
        (None, [15496], 1),
        (1, [15496], 1),
        (1, [15496], 1),
        (2, [], 0),
        (3, [], 0),
    ]
    round_trip_df = encode_documents(documents_df, tokenizer, decode=True)
    assert (
        tuples(round_trip_df, "n_tokens", "decoded")
        == [(0, b"")] * 2 + [(1, b"Hello")] * 3
    )
    assert plan(round_trip_df).count("encode_texts(") == 1
    assert encode_documents(documents_df.limit(0), tokenizer).isEmpty()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        MergeTable.of({token: rank for rank, token in enumerate(BYTES[1:])})


def test_token_round_trip_query_matches_tiktoken_on_sample_data(spark, data_dir):
    def build_expected_row(doc_id, text):
        ids = tiktoken_encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    tiktoken_encode = build_tiktoken_encoder(load_ranks())
    rows = tuples(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert tuples(queries.token_round_trip(spark, data_dir)) == [
        build_expected_row(*row) for row in rows
    ]

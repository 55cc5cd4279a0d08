"""Find the word shingles that each document shares with other documents, rarest first.

Most shingles in a corpus occur once and cannot contribute to any overlap. Finding the rest takes one
shuffle by shingle and a much smaller one by document. There are about as many postings as words, so
they are shuffled as compressed *packets*, one per batch and destination, instead of one row each.
If a corpus needs so many destinations (*routes*) that packets would become tiny, the shuffle runs in
several stages (*hops*), each of which narrows the range of routes.

Each shared shingle is returned as a *token*: a unique integer id that sorts by document frequency.
Shingles are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length, xxhash64

from ledgerspark.llm.arrays import (
    slice_by_bytes,
    groups,
    limit_arrow_batch_size,
    offsets,
    concat_ranges,
    find_run_boundaries,
)

# Bytes of text shingled per batch, and bytes of text whose postings go to a single route.
_BATCH_BYTES = 6 * 2**20
_ROUTE_BYTES = 6 * 2**20
# Maximum destinations per task, chosen so that a packet still holds dozens of postings.
_MAX_FAN_OUT = 10_000
# Hot shingles are detected by sampling one in this many documents. _MAX_HOT_SHINGLES caps the broadcast at 8 MB.
_SAMPLE_STEP = 64
_HOT_SAMPLE_THRESHOLD = 8
_MAX_HOT_SHINGLES = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A token's bit fields are its frequency class, its route and its index within the route.
_CLASS_SHIFT = 56
_ROUTE_SHIFT = 28
_HOT_CLASS = 127
_HASHES, _TOKENS, _SIZES = range(3)
_PACKET_DDL = "route int, content int, nodes binary, numbers binary"
_PACKET_SCHEMA = pa.schema(
    {
        "route": pa.int32(),
        "content": pa.int32(),
        "nodes": pa.binary(),
        "numbers": pa.binary(),
    }
)


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle stage that sends each posting to the range of ``span`` routes containing its final route."""

    routes: int
    span: int

    def packets(
        self, sender_id: int, content_type: int, nodes: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        """Build packets, routing hashes by value and the rest by node. Senders are spread round-robin over a span."""
        keys = values.view(np.uint64) if content_type == _HASHES else mix_hash64(nodes)
        spans = (((keys >> 32) * self.routes >> 32) // self.span).astype(
            np.min_scalar_type(self.routes)
        )
        rows = [
            (
                span * self.span + sender_id % self.span,
                content_type,
                pack(nodes[indices]),
                pack(values[indices]),
            )
            for span, indices in groups(spans)
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PACKET_SCHEMA))
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in input order, and their row indices.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces
    one shingle, and a text that is null or has no words produces none.
    """
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(split_texts.flatten(), "")
    words = (
        split_texts.flatten()
        .filter(is_word)
        .cast(pa.large_binary())
        .dictionary_encode()
    )
    word_counts = np.bincount(
        pc.list_parent_indices(split_texts).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short one still fills a complete shingle.
    starts = offsets(word_counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += padded_hashes[offset : offset + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER

    shingle_counts = np.where(
        word_counts < width, word_counts > 0, word_counts - width + 1
    )
    for start, count in zip(starts.tolist(), shingle_counts.tolist()):
        hashes[start : start + count].sort()
    hashes = hashes[concat_ranges(starts[:-1], shingle_counts)]
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[is_first], rows[is_first]


def merge_duplicate_nodes(
    nodes: np.ndarray, hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate ``nodes``, taking the union of each node's shingle sets from ``compute_shingle_sets``.

    This ensures that a batch emits each posting once, however many rows share an id.
    """
    unique_nodes, inverse, counts = np.unique(
        nodes, return_inverse=True, return_counts=True
    )
    if len(unique_nodes) == len(nodes):
        return nodes, hashes, rows
    rows = inverse[rows]
    candidates = np.flatnonzero(counts[rows] > 1)
    candidates = candidates[np.lexsort([hashes[candidates], rows[candidates]])]
    duplicates = candidates[1:][
        (np.diff(hashes[candidates]) == 0) & (np.diff(rows[candidates]) == 0)
    ]
    return unique_nodes, np.delete(hashes, duplicates), np.delete(rows, duplicates)


def group_shared_shingles(texts: DataFrame, width: int) -> GroupedData:
    """Return shared-shingle packets for ``texts`` (node, text), in bounded-size groups for ``read_documents``."""
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    first_hop, *remaining_hops = _plan_shuffle_stages(
        max(spark.sparkContext.defaultParallelism, math.ceil(text_bytes / _ROUTE_BYTES))
    )

    def apply_by_route(
        packets: DataFrame,
        func: Callable[[pa.Table, _ShuffleStage], pa.Table],
        hop: _ShuffleStage,
    ) -> DataFrame:
        return packets.groupBy("route").applyInArrow(
            lambda group: func(group, hop), _PACKET_DDL
        )

    def apply_remaining_hops(packets: DataFrame) -> DataFrame:
        for hop in remaining_hops:
            packets = apply_by_route(packets, _forward_packets, hop)
        return packets

    hot_shingles = spark.sparkContext.broadcast(_find_hot_shingles(texts, width))
    postings = texts.mapInArrow(
        partial(_emit_postings, width=width, hop=first_hop, hot=hot_shingles),
        _PACKET_DDL,
    )
    return apply_remaining_hops(
        apply_by_route(apply_remaining_hops(postings), _emit_shared_tokens, first_hop)
    ).groupBy("route")


def read_documents(packets: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (node, shingle count, ascending tokens of shared shingles) for each node in a packet group.

    Rows with the same node are treated as one document with the union of their shingles.
    """
    token_nodes, tokens = _unpack_packets(packets, _TOKENS)
    token_indices_by_node = dict(groups(token_nodes))
    nodes, sizes = _unpack_packets(packets, _SIZES)
    for node, rows in groups(nodes):
        node_tokens = np.sort(tokens[token_indices_by_node.get(node, slice(0))])
        unique_tokens = node_tokens[find_run_boundaries(node_tokens)[:-1]]
        yield node, int(sizes[rows].sum()) - (
            len(node_tokens) - len(unique_tokens)
        ), unique_tokens


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, splitting them into byte planes so that similar bytes are adjacent."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into 64-bit integers."""
    planes = pa.decompress(packed[4:], 8 * int.from_bytes(packed[:4], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers so that the high bits are uniformly distributed."""
    mixed = values.astype(np.uint64) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIER


def _find_hot_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return the hashes of shingles frequent enough to cause partition skew, most frequent last.

    These are known to be shared, so their postings are partitioned by document instead. Sampling affects
    only how postings are routed, not the result.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _BATCH_BYTES):
                hashes, counts = np.unique(
                    compute_shingle_sets(batch["text"][chunk], width)[0],
                    return_counts=True,
                )
                yield pa.record_batch(
                    {"hash": hashes.view(np.int64), "documents": counts}
                )

    partial_counts = texts.where(xxhash64("node") % _SAMPLE_STEP == 0).mapInArrow(
        count_shingles, "hash long, documents long"
    )
    frequencies = partial_counts.groupBy("hash").agg(
        F.sum("documents").alias("documents")
    )
    hot_shingles = (
        frequencies.where(col("documents") >= _HOT_SAMPLE_THRESHOLD)
        .orderBy(desc("documents"), "hash")
        .limit(_MAX_HOT_SHINGLES)
    )
    return (
        hot_shingles.select("hash").toArrow()["hash"].to_numpy()[::-1].astype(np.uint64)
    )


def _plan_shuffle_stages(num_routes: int) -> list[_ShuffleStage]:
    num_stages = max(1, math.ceil(math.log(num_routes, _MAX_FAN_OUT)))
    fan_out = math.ceil(num_routes ** (1 / num_stages))
    return [
        _ShuffleStage(fan_out**num_stages, fan_out**remaining)
        for remaining in reversed(range(num_stages))
    ]


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, hop: _ShuffleStage, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Emit postings routed by shingle hash. Shingle counts and hot shingles are routed by document."""
    hot_hashes = pa.array(hot.value)
    build_packets = partial(hop.packets, TaskContext.get().partitionId())
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _BATCH_BYTES):
            nodes = batch["node"][chunk].to_numpy()
            nodes, hashes, rows = merge_duplicate_nodes(
                nodes, *compute_shingle_sets(batch["text"][chunk], width)
            )
            hot_ranks = pc.index_in(hashes, hot_hashes).fill_null(-1).to_numpy()
            is_cold = hot_ranks < 0
            yield build_packets(_SIZES, nodes, np.bincount(rows, minlength=len(nodes)))
            yield build_packets(
                _TOKENS,
                nodes[rows[~is_cold]],
                hot_ranks[~is_cold].astype(np.int64) | _HOT_CLASS << _CLASS_SHIFT,
            )
            yield build_packets(_HASHES, nodes[rows[is_cold]], hashes[is_cold])


def _forward_packets(packets: pa.Table, hop: _ShuffleStage) -> pa.Table:
    route = packets["route"][0].as_py()
    content_types = (_HASHES, _TOKENS, _SIZES)
    return pa.Table.from_batches(
        [
            hop.packets(route, content_type, *_unpack_packets(packets, content_type))
            for content_type in content_types
        ]
    )


def _emit_shared_tokens(packets: pa.Table, hop: _ShuffleStage) -> pa.Table:
    """Count one route's shingles and emit tokens for the shared ones, routed by document."""
    route, (nodes, hashes) = packets["route"][0].as_py(), _unpack_packets(
        packets, _HASHES
    )
    order = np.argsort(hashes)
    boundaries = find_run_boundaries(hashes[order])
    shared_runs = np.flatnonzero(np.diff(boundaries) > 1)
    frequencies = boundaries[shared_runs + 1] - boundaries[shared_runs]
    frequency_classes = (4 * np.log2(frequencies)).astype(np.int64)
    shared_tokens = (
        frequency_classes << _CLASS_SHIFT
        | route << _ROUTE_SHIFT
        | np.arange(len(shared_runs))
    )
    tokens = np.zeros(len(hashes), np.int64)
    tokens[order[concat_ranges(boundaries[shared_runs], frequencies)]] = np.repeat(
        shared_tokens, frequencies
    )
    nodes = nodes[tokens > 0]
    tokens = tokens[tokens > 0]
    token_packets = hop.packets(route, _TOKENS, nodes, tokens)
    passthrough_packets = packets.filter(
        pc.not_equal(packets["content"], _HASHES)
    ).cast(_PACKET_SCHEMA)
    return pa.Table.from_batches([token_packets, *passthrough_packets.to_batches()])


def _unpack_packets(packets: pa.Table, content_type: int) -> list[np.ndarray]:
    matching_packets = packets.filter(pc.equal(packets["content"], content_type))
    empty = np.empty(0, np.int64)
    return [
        np.concatenate([empty, *map(unpack, matching_packets[name].to_pylist())])
        for name in ("nodes", "numbers")
    ]

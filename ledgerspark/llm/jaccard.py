"""Exact Jaccard self-join on word shingles, using T-occurrence search in a partitioned index.

1. Prune documents that share too few shingles with the rest of the corpus, and deduplicate the rest.
2. Partition the remaining documents into *blocks* of bounded size, colocating similar documents.
3. Find the blocks each document must probe by prefix filtering: linked documents share one of their rarest
   shingles. A document only searches for smaller matches, so each link is found once.
4. Build an inverted index per block and probe it with DivideSkip.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerspark.llm.divide_skip import InvertedIndex
from ledgerspark.llm.links import (
    TILE_SUMMARY_SCHEMA,
    deduplicate_by_digest,
    summarize_tile,
    with_components,
)
from ledgerspark.llm.shingles import (
    pack,
    read_documents,
    mix_hash64,
    group_shared_shingles,
    unpack,
)
from ledgerspark.operators.joins import lookup_join, build_key_prefilter
from ledgerspark.sources.scratch import materialize

# Each document counts as at least this many shingles, which also bounds the documents and links per tile.
_MIN_WEIGHT = 512
# A tile holds one block plus probe documents totalling up to roughly this many times a full block's weight.
_PROBE_BLOCKS = 2

_PROFILE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "anchor": pa.int64(),
        "probe_prefix": pa.list_(pa.int64()),
        "index_prefix_length": pa.int32(),
        "tokens": pa.binary(),
    }
)


@dataclass(frozen=True)
class _JaccardThreshold:
    """Integer bounds on set size and overlap for a Jaccard similarity threshold of ``percent``."""

    percent: int

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size of a set that can match one of ``size``, which is also their minimum overlap."""
        return -(-self.percent * size // 100)

    def overlap(self, size: int, other_size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


def jaccard_join(
    documents: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = 2**18
) -> DataFrame:
    """Link ``documents`` (doc_id, text) whose ``width``-word shingle sets have Jaccard similarity >= ``percent`` %.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of directly linked documents). No link is missed. ``block_shingles``
    sets how many shingles a task indexes at a time and does not affect the result.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with fewer than
    ``width`` words is a single shingle. A text that is null or has no words has no shingles and no links.
    Rows with the same id form one document with the union of their shingles, and rows with a null id are
    dropped. Other columns are ignored, and empty input produces an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    threshold = _JaccardThreshold(percent)
    texts_df = documents.select(
        col("doc_id").cast("long").alias("node"),
        col("text").cast("string").alias("text"),
    )
    grouped = group_shared_shingles(texts_df.where("node IS NOT NULL"), width)
    profiles_df = materialize(
        grouped.applyInArrow(
            lambda group: _build_profiles(group, threshold),
            from_arrow_schema(_PROFILE_SCHEMA),
        )
    )
    distinct_df = deduplicate_by_digest(
        profiles_df, "size", "anchor", "probe_prefix", "index_prefix_length"
    )

    tokens_df = profiles_df.where("digest IS NOT NULL").select("node", "tokens")
    tiles = lookup_join(
        _assign_tiles(distinct_df, percent, block_shingles), tokens_df, ["node"]
    ).groupBy("block", "part")
    summaries_df = tiles.applyInArrow(
        lambda tile: _search_tile(tile, threshold), TILE_SUMMARY_SCHEMA
    )
    components_df = with_components(
        profiles_df.select("node", "size", "digest"), distinct_df, summaries_df
    )
    return components_df.selectExpr(
        "node AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep all rows and columns of the smallest ``doc_id`` in each ``jaccard_join`` component.

    Rows with a null id belong to no component and are kept.
    """
    components_df = jaccard_join(documents, width, percent)
    doc_id = col("doc_id").cast(documents.schema["doc_id"].dataType)
    duplicates_df = materialize(
        components_df.where("doc_id != component_id").select(doc_id)
    )
    # The prefilter lets most documents bypass the anti join, so their texts are not shuffled.
    is_candidate = build_key_prefilter(duplicates_df)
    retained_df = documents.where(is_candidate).join(
        duplicates_df, documents["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )
    return documents.where(~is_candidate).union(retained_df)


def _build_profiles(shingle_group: pa.Table, threshold: _JaccardThreshold) -> pa.Table:
    """Return each document's size, plus its search fields if it shares enough shingles to have a link."""
    profiles = []
    for node, size, tokens in read_documents(shingle_group):
        profile = {"node": node, "size": size}
        if size and len(tokens) >= threshold.smallest_partner(size):
            index_prefix_length = len(tokens) - threshold.overlap(size, size) + 1
            # Same-size documents that differ only in unique shingles count as duplicates if they meet the threshold.
            digest_prefix = np.array(
                [size, 0] if index_prefix_length > 0 else [-1, node]
            )
            profile |= {
                "digest": xxhash.xxh3_128_digest(
                    digest_prefix.tobytes() + tokens.tobytes()
                ),
                "anchor": tokens[mix_hash64(tokens).argmin()],
                "probe_prefix": tokens[
                    : len(tokens) - threshold.smallest_partner(size) + 1
                ],
                "index_prefix_length": index_prefix_length,
                "tokens": pack(tokens),
            }
        profiles.append(profile)
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)


def _assign_tiles(
    distinct_df: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Assign documents to tiles (block, part) on the index side (``indexed``), the probe side (``asks``) or both."""
    index_prefix = F.slice("probe_prefix", 1, col("index_prefix_length")).alias(
        "prefix"
    )
    indexed_df = distinct_df.where("index_prefix_length > 0").select(
        "node", "size", "copies", "anchor", index_prefix
    )
    members_df = _split_into_parts(indexed_df, "anchor", block_shingles).withColumn(
        "block", xxhash64("anchor", "part")
    )
    block_index_df = (
        members_df.select("block", "node", "size", explode("prefix").alias("token"))
        .groupBy("token", "block")
        .agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.min("node").alias("lowest"),
        )
    )
    probes_df = (
        distinct_df.select(
            "node", "size", "copies", explode("probe_prefix").alias("token")
        )
        .transform(lookup_join, block_index_df, ["token"])
        .where(
            f"100 * largest >= {percent} * size AND (smallest < size OR smallest = size AND lowest < node)"
        )
    )
    assignment_cols = ["block", "node", "size", "copies"]
    assignments_df = materialize(
        members_df.select(*assignment_cols, lit(True).alias("member"))
        .union(probes_df.select(*assignment_cols, lit(False)))
        .groupBy(assignment_cols)
        .agg(F.max("member").alias("indexed"), (~F.min("member")).alias("asks"))
    )
    target_parts = expr("explode(if(indexed, sequence(0, parts - 1), array(part)))")
    return (
        _split_into_parts(assignments_df, "block", (1 + _PROBE_BLOCKS) * block_shingles)
        .withColumn("tile", target_parts)
        .selectExpr(
            *assignment_cols, "tile AS part", "indexed", "asks AND tile = part AS asks"
        )
    )


def _split_into_parts(documents: DataFrame, key: str, max_shingles: int) -> DataFrame:
    """Hash-partition each key's documents into ``parts`` of up to roughly ``max_shingles``, adding a ``part`` id."""
    total_weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    parts_df = documents.groupBy(key).agg(
        least(ceil(total_weight / max_shingles), count("*")).alias("parts")
    )
    return lookup_join(documents, parts_df, [key]).withColumn(
        "part", pmod(xxhash64(key, "node"), col("parts"))
    )


def _search_tile(tile: pa.Table, threshold: _JaccardThreshold) -> pa.Table:
    """Link each probe document to the indexed documents that precede it by (size, id) and have enough overlap."""
    tile = tile.sort_by("node")
    sizes = tile["size"].to_numpy()
    packed_tokens = tile["tokens"].to_pylist()
    indexed_rows, probe_rows = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("indexed", "asks")
    )
    indexed_rows = indexed_rows[np.argsort(sizes[indexed_rows], kind="stable")]
    sort_keys = list(zip(sizes[indexed_rows].tolist(), indexed_rows.tolist()))
    index = InvertedIndex([unpack(packed_tokens[row]) for row in indexed_rows])

    def find_matches(row: int) -> np.ndarray:
        size = int(sizes[row])
        start = bisect_left(sort_keys, (threshold.smallest_partner(size), 0))
        end = bisect_left(sort_keys, (size, row))
        min_overlaps = threshold.overlap(size, sizes[indexed_rows[start:end]])
        return indexed_rows[
            index.search(unpack(packed_tokens[row]), start, min_overlaps)
        ]

    matches = [find_matches(row) for row in probe_rows.tolist()]
    matched_probe_rows = np.repeat(probe_rows, np.fromiter(map(len, matches), np.int64))
    return summarize_tile(
        tile, matched_probe_rows, np.concatenate([indexed_rows[:0], *matches])
    )

"""Build connected components of near duplicates from per-tile links, without materializing the pairs.

The similarity joins operate on rows with a ``node`` id and a ``digest``. Rows with the same digest are
duplicates: they link to each other and to the same other rows, so one row represents them all. A row with
a null digest has no links. The join compares the remaining rows in *tiles* of bounded size and finds each
link in exactly one tile. A tile emits one row per linked node rather than one per link.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit

from ledgerspark.operators.components import connected_components
from ledgerspark.operators.joins import lookup_join
from ledgerspark.sources.scratch import materialize

TILE_SUMMARY_SCHEMA = "node long, parent long, links long"


def deduplicate_by_digest(df: DataFrame, *shared_cols: str) -> DataFrame:
    """Return one row per digest: its smallest ``node``, number of ``copies`` and the columns its duplicates share."""
    by_digest = df.where("digest IS NOT NULL").groupBy("digest")
    shared_aggs = [first(name).alias(name) for name in shared_cols]
    return materialize(
        by_digest.agg(
            F.min("node").alias("node"), count("*").alias("copies"), *shared_aggs
        )
    )


def summarize_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return, for each linked node, the smallest node reachable within the tile and the number of rows it links to.

    The tile must be sorted by ``node``. ``left`` and ``right`` hold the row indices of each link's endpoints.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    linked = np.flatnonzero(degrees)
    parents = nodes[_find_component_roots(len(nodes), left, right)]
    return pa.table(
        {
            "node": nodes[linked],
            "parent": parents[linked],
            "links": degrees[linked].astype(np.int64),
        }
    )


def with_components(
    df: DataFrame, distinct_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Add ``component_id`` (the smallest reachable node) and ``n_links`` (the number of direct links) to each row."""
    summaries_df = materialize(summaries_df)
    components_df = connected_components(
        summaries_df.where("node > parent").select("node", "parent")
    )
    combined_df = distinct_df.select(
        "node", "digest", (col("copies") - 1).alias("links")
    )
    for other_df in (summaries_df.select("node", "links"), components_df):
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    node_stats_df = combined_df.groupBy("node").agg(
        F.max("digest").alias("digest"),
        coalesce(F.min("component"), col("node")).alias("component_id"),
        F.sum("links").alias("n_links"),
    )
    joined_df = lookup_join(
        df.where("digest IS NOT NULL"), node_stats_df.drop("node"), ["digest"]
    )
    singletons_df = df.where("digest IS NULL").withColumns(
        {"component_id": col("node"), "n_links": lit(0)}
    )
    return joined_df.unionByName(singletons_df)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots

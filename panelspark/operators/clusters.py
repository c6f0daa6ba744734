"""Cluster highly correlated assets, and select disjoint asset pairs."""

import dataclasses
import functools
import logging
import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.columns import PAIR_COLUMNS
from panelspark.functions.frames import (
    create_empty_df,
    compute_group_sizes,
    aggregate_by,
    with_columns,
)
from panelspark.functions.tiles import LINK_SCHEMA
from panelspark.operators.correlation import ReturnVectors, nearest_peers
from panelspark.operators.joins import skew_aware_join
from panelspark.sources.scratch import materialize

log = logging.getLogger(__name__)

_SELECTED_PAIRS_SCHEMA = "asset_a string, asset_b string, correlation double"
_PEERS_PER_TASK = 500_000


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child has exactly one parent and that parent is a root."""
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    node_degrees = aggregate_by(
        endpoints, ["node"], parents="sum(is_child)", edges="count(*)"
    )
    return node_degrees.where("parents > 0 AND edges > 1").isEmpty()


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``least``, the minimum parent of each edge's ``join_key`` node (child or parent), or NULL for a root.

    A skew-aware join distributes the edges of high-degree nodes across tasks.
    """
    endpoints = edges.selectExpr(
        "stack(2, 'child', child, parent, 'parent', parent, NULL) AS (role, node, above)"
    )
    min_parents = aggregate_by(
        endpoints,
        ["node"],
        least="min(above)",
        key_rows=f"count_if(role = '{join_key}')",
    )
    return skew_aware_join(
        edges,
        min_parents.where("key_rows > 0").withColumnRenamed("node", join_key),
        join_key,
        "child, parent",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``child`` to the minimum node of its connected component, given edges with ``parent`` < ``child``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which in practice converge in a
    logarithmic number of iterations and never collect a node's neighbours into one task.
    """
    edges = edges.where("child != parent")
    while not _is_star_forest(edges):
        large_star_df = _with_min_parent(edges, "parent")
        large_star_df = materialize(
            large_star_df.selectExpr(
                "child", "coalesce(least, parent) AS parent"
            ).distinct(),
            "edges",
        )
        small_star_df = _with_min_parent(large_star_df, "child")
        edges = small_star_df.selectExpr(
            "IF(parent = least, child, parent) AS child", "least AS parent"
        )
        edges = materialize(edges.distinct(), "edges")
    return edges


def correlated_clusters(
    vectors: ReturnVectors, min_correlation: float = 0.7
) -> DataFrame:
    """Return each linked asset's cluster ID (the minimum asset name in the cluster), cluster size and link count."""
    links = vectors.map_reaching(
        min_correlation, lambda blocks: blocks.links(min_correlation), LINK_SCHEMA
    )
    links = materialize(links, "links")
    components = connected_components(
        links.selectExpr("asset AS child", "root AS parent")
    )
    link_counts = aggregate_by(links, ["asset"], link_count="sum(link_count)")
    members = link_counts.join(
        components.withColumnRenamed("child", "asset"), "asset", "left"
    )
    members = materialize(
        with_columns(members, cluster_asset="coalesce(parent, asset)").drop("parent"),
        "clusters",
    )
    cluster_sizes = aggregate_by(
        members, ["cluster_asset"], cluster_size="count(*)", key_rows="count(*)"
    )
    joined_df = skew_aware_join(
        members, cluster_sizes, "cluster_asset", spread_by="asset"
    )
    return joined_df.select("asset", "cluster_asset", "cluster_size", "link_count")


def assign_clusters(assets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join each ``asset`` to the output of :func:`correlated_clusters`. Unlinked assets become singleton clusters."""
    joined_df = assets.select("asset").distinct().join(clusters, "asset", "left")
    assigned_df = with_columns(
        joined_df, cluster_asset="coalesce(cluster_asset, asset)"
    )
    return assigned_df.fillna({"cluster_size": 1, "link_count": 0})


def _explode_legs(pairs: DataFrame, output_column: str = "asset") -> DataFrame:
    return pairs.selectExpr(f"explode(array(asset_a, asset_b)) AS {output_column}")


def _match_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Repeatedly match assets in a partition that are each other's best unmatched peer.

    An asset whose best peer is in another partition is deferred to a later iteration.
    """
    peers_by_asset = {}
    for batch in batches:
        for record in batch["lists"].flatten().to_pylist():
            peers_by_asset[record["asset"]] = list(
                zip(record["peers"], record["correlations"])
            )[::-1]
    pairs = []
    matched = set()
    proposers = defaultdict(set)
    pending = list(peers_by_asset)
    while pending:
        candidates = peers_by_asset[asset := pending.pop()]
        while candidates and candidates[-1][0] in matched:
            candidates.pop()
        if asset in matched or not candidates:
            continue
        peer, correlation = candidates[-1]
        if peer in proposers[asset]:
            pairs.append(
                (
                    min(asset, peer),
                    max(asset, peer),
                    max(correlation, peers_by_asset[peer][-1][1]),
                )
            )
            matched.update((asset, peer))
            pending.extend(proposers[asset] | proposers[peer])
        else:
            proposers[peer].add(asset)
    if pairs:
        yield pa.record_batch(
            list(map(pa.array, zip(*pairs))), [*PAIR_COLUMNS, "correlation"]
        )


def _partition_by_best_correlation(peers: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition the assets' peer ``lists`` by best correlation, keeping mutual best peers in the same row.

    An asset can only be blocked by one with a better candidate. Dependency chains therefore follow partition order,
    and one iteration resolves a chain's entire segment within a partition rather than a single pair.
    """
    peer_lists = aggregate_by(
        peers,
        ["asset"],
        ranked="sort_array(collect_list(struct(peer_rank, peer, correlation)))",
    )
    best_pairs = with_columns(
        peer_lists,
        asset_a="least(asset, ranked[0].peer)",
        asset_b="greatest(asset, ranked[0].peer)",
    )
    peer_struct = (
        "struct(asset, ranked.peer AS peers, ranked.correlation AS correlations)"
    )
    best_pairs = aggregate_by(
        best_pairs,
        PAIR_COLUMNS,
        correlation="max(ranked[0].correlation)",
        lists=f"collect_list({peer_struct})",
    )
    return best_pairs.repartitionByRange(
        num_partitions, "correlation", *PAIR_COLUMNS
    ).select("lists")


def match_mutual_best_peers(
    peers: DataFrame, peers_per_task: int = _PEERS_PER_TASK
) -> DataFrame:
    """Match mutual best peers, remove them from all peer lists, and repeat until no more matches are found.

    ``peers`` is the materialised output of :func:`nearest_peers`. Each task holds at most roughly ``peers_per_task``
    of its rows.
    """
    pair_dfs = [create_empty_df(peers.sparkSession, _SELECTED_PAIRS_SCHEMA)]
    while (group_sizes := compute_group_sizes(peers, ["asset"])).groups:
        partitioned_df = _partition_by_best_correlation(
            peers, math.ceil(group_sizes.groups * group_sizes.largest / peers_per_task)
        )
        matched_df = materialize(
            partitioned_df.mapInArrow(_match_within_partition, _SELECTED_PAIRS_SCHEMA),
            "pair-book",
        )
        if matched_df.isEmpty():
            break
        pair_dfs.append(matched_df)
        unmatched_df = peers.join(_explode_legs(matched_df), "asset", "left_anti").join(
            _explode_legs(matched_df, "peer"), "peer", "left_anti"
        )
        peers = materialize(unmatched_df, "free-peers")
    log.info("Paired assets in %d steps.", len(pair_dfs) - 1)
    return functools.reduce(DataFrame.union, pair_dfs)


def disjoint_pairs(
    vectors: ReturnVectors, min_correlation: float = 0.7, peers_per_pass: int = 64
) -> DataFrame:
    """Greedily select disjoint pairs by descending correlation, down to ``min_correlation``.

    Two unmatched assets that are each other's best peer always belong to the greedy matching (Preis, 1999), so all
    such pairs are selected in parallel, regardless of the number or size of clusters. Each pass over the vectors finds
    the top ``peers_per_pass`` peers per asset. Another pass runs over the unmatched assets only if one of them had a
    full peer list.
    """
    pair_dfs = []
    while True:
        log.info("Listing the peers of %d assets.", vectors.asset_count)
        peers = materialize(
            nearest_peers(vectors, peers_per_pass, min_correlation), "peers"
        )
        pair_dfs.append(match_mutual_best_peers(peers))
        unmatched_df = peers.join(_explode_legs(pair_dfs[-1]), "asset", "left_anti")
        if unmatched_df.where(f"peer_rank = {peers_per_pass}").isEmpty():
            return functools.reduce(DataFrame.union, pair_dfs)
        unmatched_vectors = materialize(
            vectors.table.join(unmatched_df, "asset", "left_semi"), "free-assets"
        )
        vectors = dataclasses.replace(
            vectors, table=unmatched_vectors, asset_count=unmatched_vectors.count()
        )

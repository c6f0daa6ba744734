import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from panelspark.llm import clustering
from panelspark.llm.clustering import ClusterSettings, Page, cluster_vectors
from tests.llm.corpus import add_conflicting_columns
from tests.support import INF, NAN, frame

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_SETTINGS = ClusterSettings(dimensions=3, clusters=4)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_clustering(rows):
    result_df = cluster_vectors(
        add_conflicting_columns(frame(rows, VECTORS_SCHEMA).coalesce(3)), SMALL_SETTINGS
    ).detailed()
    columns = (
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
    )
    return Counter(result_df.select(*columns).collect())


def reference_clustering(rows):
    """Compute the expected k-means result using Python's arbitrary-precision integers."""
    rows = sorted(rows, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"), row[1]))
    points = [[math.floor(64 * x) for x in vector] for _, vector in rows]
    centroids = points[: SMALL_SETTINGS.clusters]
    for remaining_rounds in range(SMALL_SETTINGS.rounds, -1, -1):
        distance_matrix = [
            [
                sum((x - y) ** 2 for x, y in zip(point, centroid))
                for centroid in centroids
            ]
            for point in points
        ]
        assignments = [
            (distances.index(min(distances)), min(distances))
            for distances in distance_matrix
        ]
        for cluster_id in dict(assignments) if remaining_rounds else ():
            members = [
                point
                for point, (cluster, _) in zip(points, assignments)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    inertias = [
        sum(distance for cluster, distance in assignments if cluster == n)
        for n in range(len(centroids))
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return Counter(
        (row[0], n, distance, inertias[n], sum(inertias), digests[n])
        for row, (n, distance) in zip(rows, assignments)
    )


@pytest.mark.parametrize("block_dimensions", [1, 2, 3, 9])
@pytest.mark.parametrize("largest", [2, 128, 10**8])
def test_page_encoding_is_lossless_and_distances_are_exact(
    monkeypatch, block_dimensions, largest
):
    monkeypatch.setattr(clustering, "_DISTANCES_PER_STEP", 1000)
    points = np.random.default_rng(0).integers(-largest, largest + 1, (300, 7))
    page = Page.from_bytes(Page.encode(points, block_dimensions).to_bytes())
    distances = ((points[:, None] - points[:10]) ** 2).sum(axis=2)
    assert np.array_equal(page.decode(), points)
    assert all(
        len(np.unique(entries, axis=0)) == len(entries) for entries in page.dictionaries
    )
    assert np.array_equal(
        page.nearest(points[:10]), [distances.argmin(axis=1), distances.min(axis=1)]
    )


@pytest.mark.parametrize(
    "offset, spread", [(0, 1), (0, 0.01), (-9e6, 0.1)], ids=["plain", "ties", "large"]
)
def test_clusters_match_reference_implementation(offset, spread):
    rows = list(
        enumerate(
            np.random.default_rng(0).normal(offset, spread, (120, 3)).tolist(), -20
        )
    )
    assert run_clustering(rows) == reference_clustering(rows)


def test_duplicate_vectors_leave_redundant_clusters_empty():
    rows = [(n, [1.0, 2.0, 3.0] if n % 10 else [n / 7, -1.0, 0.0]) for n in range(100)]
    assert run_clustering(rows) == reference_clustering(rows)


def test_handles_edge_case_rows_and_empty_input():
    valid_rows = [
        (1, [0.0, 0.0, 0.0]),
        *[(2, [0.5, -0.001, 3.0])] * 2,
        (2, [0.7, 0.0, 1.0]),
        (None, [1.0, 1.0, 1.0]),
    ]
    invalid_rows = enumerate(
        [None, [], [1.0, 2.0], [1.0, None, 1.0], [NAN, 1.0, 1.0], [-INF, 1.0, 1.0]], 10
    )
    actual = run_clustering([*valid_rows, *invalid_rows, (5, [1e300, 0.0, 0.0])])
    assert actual == reference_clustering(valid_rows) + Counter([(5, *[None] * 5)])
    assert run_clustering([]) == Counter()

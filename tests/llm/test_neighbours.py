import numpy as np
import pytest
from pytest import approx

from panelspark.llm.neighbours import SearchSettings, nearest_neighbours
from panelspark.llm.projection_forest import ProjectionForest
from tests.llm.corpus import add_conflicting_columns
from tests.support import INF, NAN, frame

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def table(rows):
    return frame(list(rows), VECTORS_SCHEMA).coalesce(2)


def test_priority_queue_yields_query_leaves_first_and_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(500, 8))
    forest = ProjectionForest.fit(points, trees=3, depth=4, seed=1)
    leaf_order = list(forest.nearest_leaves(points[0]))
    assert leaf_order[:3] == forest.leaves_of(points[:1])[0].tolist() and sorted(
        leaf_order
    ) == list(range(48))
    assert forest.queue_positions(points[:1])[0, leaf_order].tolist() == list(
        range(1, 49)
    )


@pytest.mark.parametrize(
    "cluster_spread, cell_rows, most_visited",
    [(0, 9000, 0.25), (10, 9000, 0.06), (1, 700, 0.25)],
)
def test_recall_against_brute_force_on_held_out_queries(
    cluster_spread, cell_rows, most_visited
):
    rng = np.random.default_rng(0)
    centres = cluster_spread * rng.normal(size=(50, 24))
    points = (
        (centres[rng.integers(50, size=3000)] + rng.normal(size=(3000, 24)))
        .astype(np.float32)
        .astype(float)
    )
    vectors = table(enumerate(points.tolist()))
    settings = SearchSettings(leaf_rows=32, recall_queries=40, cell_rows=cell_rows)
    result = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), settings)
    neighbours = result.neighbours.collect()
    distances = {
        query_id: np.linalg.norm(points - points[query_id], axis=1)
        for query_id in range(0, 3000, 10)
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, query_distances in distances.items()
        for vec_id in np.argsort(query_distances)[1:11]
    }
    assert (
        len(neighbours) == 3000
        and len(ground_truth & {(row.query_id, row.vec_id) for row in neighbours})
        >= 0.92 * 3000
    )
    assert [row.score for row in neighbours] == approx(
        [distances[row.query_id][row.vec_id] for row in neighbours], rel=1e-14
    )
    report = result.reports[24]
    assert (
        report.visited_leaves <= most_visited * report.leaves
        and report.measured_recall >= 0.97
    )
    assert report.rows == 3000 and report.compared_rows < 0.6 * 3000


@pytest.mark.parametrize("max_copies, indexed", [(100, 304), (1000, 900)])
def test_breaks_ties_between_duplicate_vectors_by_smallest_id(
    nothing_is_broadcast, max_copies, indexed
):
    vectors = table((n, [1.0, 2.0] if n % 3 else [float(n), 50.0]) for n in range(900))
    result = nearest_neighbours(
        vectors,
        vectors,
        SearchSettings(neighbours=3, cell_rows=400, max_copies=max_copies),
    )
    neighbours = sorted(result.neighbours.where("query_id IN (2, 899)").collect())
    assert [(row.vec_id, row.score) for row in neighbours] == [
        (n, 0) for n in (1, 4, 5, 1, 2, 4)
    ]
    assert (result.neighbours.count(), result.reports[2].rows) == (2700, indexed)


def test_searches_each_dimensionality_separately_and_uses_nearest_vector_per_id():
    vectors = table(
        [
            (1, [1.0]),
            (2, [3.0]),
            (2, [9.0]),
            (3, [8.0]),
            (4, [1.0, 1.0]),
            (5, [4.0, 5.0]),
        ]
    )
    neighbours_df = nearest_neighbours(
        vectors, vectors.where("vec_id IN (2, 3, 4)")
    ).neighbours
    assert sorted(neighbours_df.collect()) == [
        (2, 1, 3, 1),
        (2, 2, 1, 2),
        (3, 1, 2, 1),
        (3, 2, 1, 7),
        (4, 1, 5, 5),
    ]


def test_ignores_invalid_and_duplicate_rows():
    invalid_rows = enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [-INF, 1.0], [1.0, 1.0, 1.0]],
        10,
    )
    rows = [(1, [1.0, 0.0]), *[(2, [4.0, 4.0])] * 2, (None, [1.0, 1.0]), *invalid_rows]
    vectors = add_conflicting_columns(table(rows))
    assert sorted(nearest_neighbours(vectors, vectors).neighbours.collect()) == [
        (1, 1, 2, 5),
        (2, 1, 1, 5),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_table_returns_no_neighbours(rows):
    assert nearest_neighbours(table(rows), table(rows)).neighbours.collect() == []

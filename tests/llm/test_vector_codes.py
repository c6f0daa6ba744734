import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.limb_products import (
    exact_dot_products,
    find_nearest_rows,
    split_limbs,
)
from panelspark.llm.vector_codes import (
    QuantizerSettings,
    encode_vectors,
    train_codebooks,
    with_label_errors,
)
from panelspark.operators import joins
from tests.llm.corpus import add_conflicting_columns
from tests.support import INF, NAN, frame

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
SMALL_SETTINGS = QuantizerSettings(parts=2, entries=5)


def run_quantization(rows, config=SMALL_SETTINGS):
    vectors = add_conflicting_columns(frame(rows, VECTORS_SCHEMA).coalesce(3))
    codes = with_label_errors(
        encode_vectors(vectors, train_codebooks(vectors, config), "label")
    )
    return Counter(
        codes.select(
            "vec_id", "code", "error", "label_error", "codebooks_sha256"
        ).collect()
    )


def reference_quantization(rows, config=SMALL_SETTINGS):
    """Compute the expected product quantization with arbitrary-precision integers. Rows must be sorted by ID."""
    subvector_dim = len(rows[0][1]) // config.parts
    codes, errors, codebook_values = [b""] * len(rows), [0] * len(rows), []
    for subspace in range(config.parts):
        subvectors = [
            [
                math.floor(config.scale * x)
                for x in row[1][subspace * subvector_dim :][:subvector_dim]
            ]
            for row in rows
        ]
        codebook = subvectors[: config.entries]
        for remaining_rounds in range(config.rounds, -1, -1):
            distances = [
                [
                    sum((x - y) ** 2 for x, y in zip(subvector, centroid))
                    for centroid in codebook
                ]
                for subvector in subvectors
            ]
            assignments = [
                row_distances.index(min(row_distances)) for row_distances in distances
            ]
            for centroid_id in set(assignments) if remaining_rounds else ():
                members = [
                    subvector
                    for subvector, assigned_id in zip(subvectors, assignments)
                    if assigned_id == centroid_id
                ]
                codebook[centroid_id] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codes = [
            code + bytes([centroid_id]) for code, centroid_id in zip(codes, assignments)
        ]
        errors = [
            error + min(row_distances)
            for error, row_distances in zip(errors, distances)
        ]
        codebook_values += [str(value) for centroid in codebook for value in centroid]
    digest = hashlib.sha256(",".join(codebook_values).encode()).hexdigest()
    label_errors = [
        sum(error for other, error in zip(rows, errors) if other[2] == row[2])
        for row in rows
    ]
    return Counter(
        (row[0], *results, digest)
        for row, *results in zip(rows, codes, errors, label_errors)
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 300), st.integers(1, 52), st.integers(0, 1000))
def test_exact_dot_products_match_arbitrary_precision(dim, left_bits, seed):
    rng = np.random.default_rng(seed)
    right_bits = 63 - left_bits - dim.bit_length()
    left, right = (
        rng.integers(-(2**bits), 2**bits, (3, dim)) for bits in (left_bits, right_bits)
    )
    assert (
        exact_dot_products(left, right).tolist()
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


def test_limb_arithmetic_finds_nearest_centroid_when_floats_lose_precision():
    point = np.array([[2**29 + 1, 2**29]])
    centroids = 2**29 + np.array([[1, 2], [2, 1], [0, 0], [1, 1]])
    float_scores = (centroids.astype(float) ** 2).sum(
        axis=1
    ) - 2.0 * point @ centroids.T
    assert len(split_limbs(point, 25)) == 2 and float_scores.argmin() == 0
    assert [result.tolist() for result in find_nearest_rows(point, centroids)] == [
        [2],
        [1],
    ]


@pytest.mark.parametrize(
    "offset, spread", [(0, 1), (0, 0.004), (-2e6, 0.02)], ids=["plain", "ties", "large"]
)
def test_quantization_matches_reference(offset, spread):
    points = np.random.default_rng(0).normal(offset, spread, (90, 6)).tolist()
    rows = [(3 * n - 40, point, n % 4 or None) for n, point in enumerate(points)]
    assert run_quantization(rows[::-1]) == reference_quantization(rows)


def test_skewed_label_is_salted_when_broadcast_is_disabled(
    monkeypatch, nothing_is_broadcast
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 7)
    rows = [(n, [n / 9, n % 7], n if n % 3 else None) for n in range(60)]
    assert run_quantization(rows) == reference_quantization(rows)


def test_quantization_handles_edge_case_rows():
    valid_rows = [
        (1, [0.0, 0.0], 1),
        *[(2, [0.5, -0.001], None)] * 2,
        (2, [0.7, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    invalid_rows = [
        (0, vector, 1) for vector in (None, [1.0, None], [NAN, 1.0], [-INF, 1.0])
    ]
    actual = run_quantization(
        [
            *valid_rows,
            *invalid_rows,
            (5, [1e30, 0.0], 5),
            (6, [1.0, 2.0, 3.0], 6),
            (7, [], 7),
        ]
    )
    singleton_codebooks = [(6, b"256,512,768,0"), (7, b"0,0")]
    expected_edge_cases = [
        (5, *[None] * 4),
        *(
            (n, bytes(2), 0, 0, hashlib.sha256(codebook).hexdigest())
            for n, codebook in singleton_codebooks
        ),
    ]
    assert actual == reference_quantization(valid_rows) + Counter(expected_edge_cases)
    assert run_quantization([]) == Counter()


def test_reconstruction_error_matches_reported_error():
    points = np.random.default_rng(1).normal(size=(40, 5))
    vectors = frame(
        [(n, point, 0) for n, point in enumerate(points.tolist())], VECTORS_SCHEMA
    ).coalesce(2)
    codebooks = train_codebooks(vectors, SMALL_SETTINGS)
    for row in encode_vectors(vectors, codebooks).collect():
        assert (
            (codebooks.decode(row.code, 5) - np.floor(256 * points[row.vec_id])) ** 2
        ).sum() == row.error
    with pytest.raises(ValueError, match="max_codebook_values"):
        train_codebooks(vectors, QuantizerSettings(max_codebook_values=10))

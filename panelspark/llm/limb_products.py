"""Exact integer matrix multiplication using floating-point BLAS for speed.

A float64 represents every integer below 2**53 exactly. Integers are split into limbs narrow enough that no sum of limb
products reaches that bound, regardless of BLAS summation order. The limb products are then shifted and added as int64.
"""

import numpy as np

_FLOAT64_PRECISION_BITS = 53


def split_limbs(values: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split values into the fewest signed limbs in base ``2**limb_bits`` that fit them, least significant first."""
    magnitudes = np.abs(values)
    signs = np.sign(values).astype(np.float64)
    max_bit_length = max(int(magnitudes.max(initial=0)).bit_length(), 1)
    return [
        signs * (magnitudes >> shift & (1 << limb_bits) - 1)
        for shift in range(0, max_bit_length, limb_bits)
    ]


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise dot products of ``left`` and ``right`` rows, exact if they fit in int64. Both may be batched."""
    limb_bits = (_FLOAT64_PRECISION_BITS - left.shape[-1].bit_length()) // 2
    right_limbs = split_limbs(right.swapaxes(-1, -2), limb_bits)
    products = None
    for left_index, left_limb in enumerate(split_limbs(left, limb_bits)):
        for limb_offset, right_limb in enumerate(right_limbs, left_index):
            partial = (left_limb @ right_limb).astype(np.int64)
            products = (
                partial
                if products is None
                else products + (partial << limb_bits * limb_offset)
            )
    return products


def find_nearest_rows(
    points: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest candidate and its exact squared distance. Ties go to the first."""
    partial_distances = exact_dot_products(points, -2 * candidates)
    partial_distances += (candidates * candidates).sum(axis=-1)[..., None, :]
    nearest = partial_distances.argmin(axis=-1)
    return nearest, np.take_along_axis(partial_distances, nearest[..., None], -1)[
        ..., 0
    ] + (points * points).sum(axis=-1)

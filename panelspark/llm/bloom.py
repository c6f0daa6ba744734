"""A blocked Bloom filter over 64-bit hashes, used to filter out non-matching rows before a join (Putze et al. 2007)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from panelspark.functions.frames import aggregate_by

MAX_FILTER_BYTES = 64 << 20

# Number of bits set per hash. They all fall in one 64-bit cell, so a lookup needs only one memory access.
_NUM_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with no false negatives. False positives increase once its size is capped at :data:`MAX_FILTER_BYTES`."""

    cells: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, key_expr: str, expected_count: int, bits_per_key: int = 16
    ) -> "BloomFilter":
        """Build a filter sized for ``expected_count`` values of ``key_expr``, merging bits across tasks with ``bit_or``."""
        cells = np.zeros(
            min(
                2 ** (expected_count * bits_per_key // 64).bit_length(),
                MAX_FILTER_BYTES // 8,
            ),
            np.int64,
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {6 * probe}) & 63))"
            for probe in range(_NUM_PROBES)
        )
        cell_expr = f"shiftright(key, {6 * _NUM_PROBES}) & {len(cells) - 1}"
        masks_df = df.selectExpr(f"{key_expr} AS key").selectExpr(
            f"{cell_expr} AS cell", f"{mask_expr} AS bits"
        )
        merged_masks = aggregate_by(masks_df, ["cell"], bits="bit_or(bits)").toArrow()
        cells[merged_masks["cell"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(cells)

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that might be in the filter."""
        cells = self.cells[hashes >> 6 * _NUM_PROBES & len(self.cells) - 1]
        candidates = np.flatnonzero(cells >> (hashes & 63) & 1)
        for probe in range(1, _NUM_PROBES):
            candidates = candidates[
                cells[candidates] >> (hashes[candidates] >> 6 * probe & 63) & 1 == 1
            ]
        return candidates

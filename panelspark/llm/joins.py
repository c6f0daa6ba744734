"""Join rows to a lookup table without shuffling the text of unmatched rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.frames import can_broadcast
from panelspark.llm.bloom import BloomFilter
from panelspark.llm.shipping import broadcast_model
from panelspark.operators.joins import materialize_with_size


def prefilter_for_join(
    df: DataFrame,
    row_hash_expr: str,
    lookup_df: DataFrame,
    lookup_hash_expr: str,
    array_cells: str = "0",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prefilter wide rows for a join, returning the definitely unmatched rows, the candidates and the lookup table.

    A small lookup table is broadcast, and every row is a candidate. A large one would make the join shuffle every row,
    so a Bloom filter on its hashes first excludes nearly all unmatched rows. Only the hashes are sent to Python.
    """
    lookup_df, num_rows, num_cells = materialize_with_size(lookup_df, array_cells)
    if can_broadcast(num_cells):
        return df.limit(0), df, F.broadcast(lookup_df)
    get_bloom_filter = broadcast_model(
        df.sparkSession, BloomFilter.of(lookup_df, lookup_hash_expr, num_rows)
    )

    @F.arrow_udf("boolean")
    def might_match(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(
                get_bloom_filter().suspects(hashes.to_numpy()), minlength=len(hashes)
            )
            > 0
        )

    is_candidate = might_match(F.expr(row_hash_expr))
    return df.where(~is_candidate), df.where(is_candidate), lookup_df

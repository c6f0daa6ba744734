"""Deterministic, bounded-size sampling for fitting models and dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``key_cols`` hashes, regardless of partitioning.

    A plain top-N would collect ``max_rows`` rows from every partition. Prefiltering on a hash threshold about twice
    as large as needed reduces the total to a small multiple of ``max_rows``.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2.0**53
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.where(normalized_hash < fraction).orderBy(normalized_hash).limit(max_rows)

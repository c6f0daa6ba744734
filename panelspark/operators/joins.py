"""Join rows to a per-key lookup table, salting hot keys to avoid task skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.frames import (
    broadcast_if_small,
    can_broadcast,
    aggregate_by,
    with_columns,
)
from panelspark.sources.scratch import materialize

ROWS_PER_SALT = 1_000_000


def materialize_with_size(
    table: DataFrame, array_cells: str
) -> tuple[DataFrame, int, int]:
    """Materialize the table and return it with its row count and cell count, including each row's ``array_cells``."""
    materialized = materialize(table, "join-side")
    cell_count_expr = f"coalesce(sum({len(materialized.columns)} + {array_cells}), 0)"
    return (
        materialized,
        *aggregate_by(materialized, [], rows="count(*)", cells=cell_count_expr).first(),
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    array_cells: str = "0",
) -> DataFrame:
    """Null-safe join narrow ``rows`` to a lookup table with a few rows per ``key``.

    ``lookup`` must have a ``key_rows`` column with each key's row count in ``rows``. If it is too large to broadcast,
    each hot key is salted by a hash of the ``spread_by`` expression, using as many salts as its row count requires.
    There is at most one hot key per million rows.
    """
    lookup, _, cell_count = materialize_with_size(lookup, array_cells)
    lookup = lookup.withColumnRenamed(key, "_key")
    join_condition = rows[key].eqNullSafe(lookup["_key"])
    if can_broadcast(cell_count):
        return rows.join(F.broadcast(lookup), join_condition, how).drop(
            "_key", "key_rows"
        )

    lookup = with_columns(lookup, _salts=f"ceil(key_rows / {ROWS_PER_SALT})")
    hot_keys = (
        lookup.where("_salts > 1").selectExpr("_key AS _hot", "_salts").distinct()
    )
    salted = rows.join(
        broadcast_if_small(hot_keys, 2 * hot_keys.count()),
        rows[key].eqNullSafe(hot_keys["_hot"]),
        "left",
    )
    salted = with_columns(
        salted, _salt=f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))"
    ).drop("_hot", "_salts")
    replicated = with_columns(lookup, _copy="explode(sequence(0, _salts - 1))")
    joined = salted.join(
        replicated, join_condition & (salted["_salt"] == replicated["_copy"]), how
    )
    return joined.drop("_key", "key_rows", "_salts", "_salt", "_copy")

"""Helpers for applying named SQL expressions to DataFrames."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_CELLS = 4_000_000


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, return a single global row."""
    return df.groupBy(*keys).agg(
        *(
            F.expr(f"{sql} AS {quote_identifier(name)}")
            for name, sql in aggregates.items()
        )
    )


def quote_identifier(name: str) -> str:
    """Quote and escape a user-supplied column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by their literal names, ignoring duplicate names."""
    return df.selectExpr(*map(quote_identifier, dict.fromkeys(names)))


def require_columns(df: DataFrame, names: Iterable[str], input_name: str) -> None:
    """Raise a ``ValueError`` naming the input and any missing columns, before any Spark job starts."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(
            f"The {input_name} must have the column(s) {missing}, but has only {df.columns}."
        )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in struct_type
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Arrow yields a local relation, which needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def can_broadcast(cells: int) -> bool:
    """Return whether a table with this many cells (rows times columns) is small enough to broadcast."""
    return cells <= MAX_BROADCAST_CELLS


def broadcast_if_small(df: DataFrame, cells: int) -> DataFrame:
    """Add a broadcast hint if ``cells`` is within the limit; leave larger DataFrames to a shuffle join."""
    return F.broadcast(df) if can_broadcast(cells) else df


def hint_join_by_row_count(stored: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join for a stored table, based on its row count.

    The optimizer estimates size from the files on disk. Sorted keys compress so well that it would broadcast them
    regardless of row count.
    """
    return stored.hint(
        "broadcast" if can_broadcast(stored.count() * len(stored.columns)) else "merge"
    )


def top_n_rows(
    df: DataFrame, count: int, order_by: Sequence[str], position: str
) -> DataFrame:
    """Return the top ``count`` rows, with a 1-based row number in the ``position`` column.

    Prefix a column in ``order_by`` with a minus sign to sort it descending. Each task keeps only its local top rows,
    and the unpartitioned window processes at most ``count`` rows.
    """
    sort_columns = [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in order_by
    ]
    clause = ", ".join(
        f"{name[1:]} DESC" if name.startswith("-") else name for name in order_by
    )
    return with_columns(
        df.orderBy(*sort_columns).limit(count),
        **{position: f"row_number() OVER (ORDER BY {clause})"},
    )


class GroupSizes(NamedTuple):
    """The number of groups and the row count of the largest group."""

    groups: int
    largest: int


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Compute the group count and maximum group size, which operators use to size their query plans."""
    sizes_df = aggregate_by(df, keys, size="count(*)")
    return GroupSizes(
        *aggregate_by(
            sizes_df, [], groups="count(*)", largest="coalesce(max(size), 0)"
        ).first()
    )


def unpivot_features(
    df: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot feature columns into ``feature_index`` and ``value``. The index is a cheaper key than the name."""
    values_expr = (
        f"CAST(array({', '.join(map(quote_identifier, features))}) AS array<double>)"
    )
    return df.selectExpr(
        *map(quote_identifier, id_columns),
        f"posexplode({values_expr}) AS (feature_index, value)",
    )


def attach_feature_names(
    per_feature_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace ``feature_index`` with the ``feature`` name. Features with no input row get a row of NULLs."""
    names_df = create_local_df(
        per_feature_df.sparkSession,
        enumerate(features),
        "feature_index int, feature string",
    )
    results_df = broadcast_if_small(
        per_feature_df, len(features) * len(per_feature_df.columns)
    )
    return names_df.join(results_df, "feature_index", "left").drop("feature_index")

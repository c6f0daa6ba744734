"""Helpers for joining an operator's results back to a documents DataFrame.

Documents are keyed by ``(doc_id, text_hash)``. A null or duplicate id therefore never causes the result for one text to
be applied to another, and duplicate rows always get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.frames import broadcast_if_small, require_columns
from panelspark.llm.joins import prefilter_for_join
from panelspark.sources.scratch import materialize

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def select_document_keys(docs: DataFrame, *expressions: str) -> DataFrame:
    """Select the document key and the given expressions. Other columns are dropped to avoid name collisions."""
    require_columns(docs, ["doc_id", "text"], "documents")
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "xxhash64(text) AS text_hash", *expressions
    )


def materialize_with_join_hint(df: DataFrame, label: str) -> DataFrame:
    """Materialize and count a DataFrame of fixed-width columns, so that joins broadcast it only if it is small."""
    materialized_df = materialize(df, label)
    return broadcast_if_small(
        materialized_df, materialized_df.count() * len(materialized_df.columns)
    )


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the join condition between full documents and a materialized DataFrame of document keys."""
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        F.xxhash64(docs["text"]) == results["text_hash"]
    )


def prefilter_documents(
    docs: DataFrame, results: DataFrame, array_cells: str = "0"
) -> tuple[DataFrame, ...]:
    """Return the documents that cannot match ``results``, those that may, and the results; see :func:`prefilter_for_join`."""
    key_hash_expr = "xxhash64(CAST(doc_id AS bigint), xxhash64(text))"
    return prefilter_for_join(
        docs, key_hash_expr, results, "xxhash64(doc_id, text_hash)", array_cells
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the document key, keeping all columns. Prefiltering limits the shuffle."""
    unmatched_df, candidates_df, rejected_keys = prefilter_documents(
        docs, rejected.select(*DOCUMENT_KEY_COLUMNS).distinct()
    )
    return unmatched_df.union(
        candidates_df.join(
            rejected_keys,
            document_join_condition(candidates_df, rejected_keys),
            "left_anti",
        )
    )

"""Measure feature drift relative to a model's training period."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.functions.frames import (
    create_empty_df,
    attach_feature_names,
    quote_identifier,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.operators.column_ranks import coalesce_batches, values_at_ranks

_SCHEMA = "feature string, month_start date, row_count bigint, psi double, outside_share double"

# Additive smoothing applied to every bin count, to avoid log(0) for empty bins.
_PSEUDOCOUNT = 0.5


def _rounded_feature_exprs(features: Sequence[str]) -> list[str]:
    """Round features to nine decimals, so floating-point noise cannot move a value across a bin edge it ties with."""
    cast_exprs = (f"double({quote_identifier(name)})" for name in features)
    return [
        f"IF(abs({x}) < 1e7, rint({x} * 1e9) / 1e9, {x}) AS _{index}"
        for index, x in enumerate(cast_exprs)
    ]


def _bin_shares(
    df: DataFrame,
    month_expr: str,
    features: Sequence[str],
    bin_edges: np.ndarray,
    prefix: str,
) -> DataFrame:
    """Compute ``row_count``, each bin's share and ``outside_share`` per ``feature_index`` and ``month_start``.

    ``bin_edges`` has one row per feature: the training minimum, the interior edges and the training maximum.
    """
    bins = bin_edges.shape[1] - 1

    def count_by_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            months = (
                chunk["month_start"]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
            )
            month_offsets = months.indices.to_numpy().astype(np.int64) * bins
            for index, feature_edges in enumerate(bin_edges):
                values = chunk[index].to_numpy()
                bin_ids = month_offsets + feature_edges[1:-1].searchsorted(values)
                bin_counts = np.bincount(bin_ids)
                outside_counts = np.bincount(
                    bin_ids[(values < feature_edges[0]) | (values > feature_edges[-1])],
                    minlength=len(bin_counts),
                )
                nonempty_ids = np.flatnonzero(bin_counts)
                keys = {
                    "feature_index": np.full(len(nonempty_ids), index),
                    "month_start": months.dictionary.take(nonempty_ids // bins),
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "bin": nonempty_ids % bins,
                        "size": bin_counts[nonempty_ids],
                        "outside": outside_counts[nonempty_ids],
                    }
                )

    rounded_df = df.selectExpr(
        *_rounded_feature_exprs(features), f"{month_expr} AS month_start"
    )
    partial_counts = rounded_df.mapInArrow(
        count_by_bin,
        "feature_index bigint, month_start date, bin bigint, size bigint, outside bigint",
    )
    smoothed_total = f"(sum(size) + {bins * _PSEUDOCOUNT}D)"
    share_exprs = {
        f"{prefix}_{n}": f"(sum(IF(bin = {n}, size, 0)) + {_PSEUDOCOUNT}D) / {smoothed_total}"
        for n in range(bins)
    }
    summary_exprs = {
        "row_count": "sum(size)",
        "outside_share": "sum(outside) / sum(size)",
    }
    return aggregate_by(
        partial_counts, ["feature_index", "month_start"], **summary_exprs, **share_exprs
    )


def population_stability(
    train_df: DataFrame, current_df: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the population stability index (``psi``) of ``current_df`` against ``train_df`` per feature and month.

    Bin edges are exact quantiles of the training values, and a value equal to an edge falls in the lower bin. As a rule
    of thumb, a PSI above 0.25 calls for retraining. ``outside_share`` is the fraction of rows outside the training
    range, where tree models cannot distinguish values. Both inputs must be free of NULLs, and should be materialised
    because they are scanned several times.
    """
    for df in (train_df, current_df):
        require_columns(df, ("trade_date", *features), "feature matrix")
    if bins < 2:
        raise ValueError(f"A distribution needs at least 2 bins, not {bins}.")
    if not features or not (train_count := train_df.count()):
        return create_empty_df(train_df.sparkSession, _SCHEMA)
    ranks = [1, *((k * train_count + bins - 1) // bins for k in range(1, bins + 1))]
    bin_edges = np.array(
        values_at_ranks(
            train_df.selectExpr(*_rounded_feature_exprs(features)),
            [ranks] * len(features),
        )
    )

    train_shares = _bin_shares(
        train_df, "CAST(NULL AS date)", features, bin_edges, "train"
    )
    train_shares = train_shares.drop("month_start", "row_count", "outside_share")
    monthly_shares = _bin_shares(
        current_df, "trunc(trade_date, 'month')", features, bin_edges, "later"
    )
    psi_expr = " + ".join(
        f"(later_{n} - train_{n}) * ln(later_{n} / train_{n})" for n in range(bins)
    )
    baseline_df = attach_feature_names(
        with_columns(train_shares, number="feature_index"), features
    )
    joined_df = monthly_shares.join(
        baseline_df.withColumnRenamed("number", "feature_index"), "feature_index"
    )
    return joined_df.selectExpr(
        "feature", "month_start", "row_count", f"{psi_expr} AS psi", "outside_share"
    )

"""Attribute a portfolio's daily return to factor exposures, using one cross-sectional regression per date.

A date can have any number of assets, so its rows are never collected into one task. A single aggregation computes the
covariances the regression needs, and only that result, one row per date, is passed to the solver.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.columns import EPSILON
from panelspark.functions.frames import (
    select_columns,
    quote_identifier,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.scalars import text
from panelspark.functions.tiles import as_matrix
from panelspark.operators.features import daily_moments, standardize_with_moments
from panelspark.sources.scratch import materialize

SPECIFIC = "specific"

# Factors are treated as collinear when the determinant of their correlation matrix is below this threshold.
_MIN_DETERMINANT = 1e-9


def _build_ols_solver(num_factors: int):
    """Build a UDF that computes OLS slopes from the upper triangle of the factor and return covariance matrix."""

    @F.arrow_udf("array<double>")
    def solve_ols(upper_triangles: pa.Array) -> pa.Array:
        rows, columns = np.triu_indices(num_factors + 1)
        covariances = np.empty((len(upper_triangles), num_factors + 1, num_factors + 1))
        covariances[:, rows, columns] = covariances[:, columns, rows] = as_matrix(
            upper_triangles
        )
        cov_xx = covariances[:, :num_factors, :num_factors]
        cov_xy = covariances[:, :num_factors, num_factors:]
        with np.errstate(divide="ignore", invalid="ignore"):
            is_solvable = (
                np.linalg.det(cov_xx) / cov_xx.diagonal(axis1=1, axis2=2).prod(axis=1)
                >= _MIN_DETERMINANT
            )
        slopes = np.linalg.solve(
            np.where(is_solvable[:, None, None], cov_xx, np.eye(num_factors)), cov_xy
        )[..., 0]
        return pa.array(
            [row if is_valid else None for row, is_valid in zip(slopes, is_solvable)],
            pa.list_(pa.float64()),
        )

    return solve_ols


def attribute_to_factors(
    holdings: DataFrame, factors: Sequence[str], return_column: str
) -> DataFrame:
    """Compute ``exposure``, ``factor_return`` and their product, ``contribution``, per date and ``component``.

    ``holdings`` must have one row per asset and date, with non-NULL ``weight``, factors and return. The factors are
    standardised per date and fitted jointly with an intercept. The ``specific`` component is the residual of the
    portfolio's gross return. On a date with too few assets, a constant factor or collinear factors, the factor
    components are NULL and the entire return is attributed to ``specific``.
    """
    require_columns(
        holdings, ("trade_date", "weight", return_column, *factors), "table of holdings"
    )
    if not factors or SPECIFIC in factors:
        raise ValueError(
            f"Attribution needs some factors, and none may be called {SPECIFIC!r}."
        )
    input_df = materialize(
        select_columns(holdings, "trade_date", "weight", return_column, *factors),
        "holdings",
    )
    zscore_columns = {f"_z{index}": name for index, name in enumerate(factors)}
    moments = materialize(daily_moments(input_df, zscore_columns), "factor-moments")
    column_pairs = itertools.combinations_with_replacement(
        [*zscore_columns, quote_identifier(return_column)], 2
    )
    daily_stats = aggregate_by(
        standardize_with_moments(input_df, moments, zscore_columns),
        ["trade_date"],
        asset_count="count(*)",
        gross_ret=f"sum(weight * {quote_identifier(return_column)})",
        exposures=f"array({', '.join(f'sum(weight * {name})' for name in zscore_columns)})",
        covariances=f"array({', '.join(f'covar_pop({left}, {right})' for left, right in column_pairs)})",
    )
    slopes_df = daily_stats.withColumn(
        "slopes", _build_ols_solver(len(factors))("covariances")
    ).join(moments, "trade_date")
    has_variance = " AND ".join(
        f"deviation_of_{name} >= {EPSILON}" for name in zscore_columns
    )
    is_fitted = (
        f"asset_count >= {len(factors) + 2} AND {has_variance} AND slopes IS NOT NULL"
    )
    fitted_df = with_columns(
        slopes_df,
        **{name: f"IF({is_fitted}, {name}, NULL)" for name in ("exposures", "slopes")},
    )

    contribution_exprs = [
        f"exposures[{index}] * slopes[{index}]" for index in range(len(factors))
    ]
    stack_rows = [
        f"{text(name)}, exposures[{n}], slopes[{n}], {contribution_exprs[n]}"
        for n, name in enumerate(factors)
    ]
    stack_rows.append(
        f"{text(SPECIFIC)}, NULL, NULL, gross_ret - coalesce({' + '.join(contribution_exprs)}, 0D)"
    )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (component, exposure, factor_return, contribution)"
    unpivoted_df = fitted_df.selectExpr("trade_date", "asset_count", stack_expr)
    return unpivoted_df.select(
        "trade_date",
        "component",
        "asset_count",
        "exposure",
        "factor_return",
        "contribution",
    )

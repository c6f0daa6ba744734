"""Aggregate expressions that return NULL for degenerate groups."""


def varies(expr: str) -> str:
    """Return whether the group contains at least two distinct values.

    Testing the variance is unreliable: merging partial aggregates leaves floating-point error where it should be zero.
    """
    return f"coalesce(min({expr}) < max({expr}), false)"


def clipped_correlation(expr: str) -> str:
    """Clip a correlation to [-1, 1] to guard against floating-point error, preserving NULL."""
    return f"IF(abs({expr}) > 1, signum({expr}), {expr})"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation over rows where both values are non-null.

    The result is NULL if either input is constant, a case in which the built-in ``corr`` fails.
    """
    both_vary = f"{varies(f'IF({y} IS NULL, NULL, {x})')} AND {varies(f'IF({x} IS NULL, NULL, {y})')}"
    raw_corr = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    return f"IF({both_vary}, {clipped_correlation(raw_corr)}, NULL)"


def latest_non_null(expr: str) -> str:
    """Return the non-null value with the latest trade date."""
    return f"max_by({expr}, IF({expr} IS NULL, NULL, trade_date))"


def approx_quantile_grid(expr: str, num_bins: int) -> str:
    """Return a sorted array of ``num_bins + 1`` evenly spaced quantiles, from the group's minimum to its maximum.

    The quantiles come from a mergeable sketch, with a rank error of at most a quarter of a bin.
    """
    probabilities = ", ".join(f"{i / num_bins!r}D" for i in range(num_bins + 1))
    return f"percentile_approx({expr}, array({probabilities}), {4 * num_bins})"

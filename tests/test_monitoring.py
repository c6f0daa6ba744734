"""Test factor attribution and factor drift against NumPy, including degenerate dates and factors."""

import numpy as np
from pytest import approx

from panelspark.operators.attribution import attribute_to_factors
from panelspark.operators.drift import population_stability
from panelspark.operators.quantiles import order_statistics
from tests.support import day, frame

HOLDINGS_SCHEMA = (
    "trade_date date, weight double, ret double, `size.1` double, value double"
)
FACTORS_SCHEMA = "trade_date date, steady double, moved double, tied double"


def run_attribution(*daily_holdings: np.ndarray) -> dict:
    rows = [
        (day(n), *row)
        for n, holdings in enumerate(daily_holdings)
        for row in holdings.tolist()
    ]
    result = attribute_to_factors(
        frame(rows, HOLDINGS_SCHEMA), ["size.1", "value"], "ret"
    ).collect()
    return {((row.trade_date - day(0)).days, row.component): row[2:] for row in result}


def test_contributions_match_joint_regression_and_sum_to_portfolio_return():
    holdings = np.random.default_rng(0).normal(size=(30, 4)) @ np.triu(
        np.ones((4, 4))
    ) + [0, 0, 1e6, 0]
    (weights, returns), factors = holdings.T[:2], holdings[:, 2:]
    zscores = (factors - factors.mean(axis=0)) / (factors.std(axis=0, ddof=1) + 1e-9)
    exposures = weights @ zscores
    slopes = np.linalg.lstsq(np.column_stack([zscores, np.ones(30)]), returns)[0][:2]
    assert run_attribution(holdings) == {
        (0, "size.1"): approx((30, exposures[0], slopes[0], exposures[0] * slopes[0])),
        (0, "value"): approx((30, exposures[1], slopes[1], exposures[1] * slopes[1])),
        (0, "specific"): (
            30,
            None,
            None,
            approx(weights @ returns - exposures @ slopes),
        ),
    }


def test_degenerate_date_attributes_entire_return_to_specific_component():
    valid = np.random.default_rng(1).normal(size=(9, 4))
    degenerate = [
        valid[:1],
        valid[:3],
        valid * [1, 1, 0, 1],
        valid * [1, 1, 1e-10, 1],
        valid[:, [0, 1, 2, 2]],
    ]
    result = run_attribution(*degenerate, valid[:4])
    for n, holdings in enumerate(degenerate):
        assert (
            result[n, "size.1"]
            == result[n, "value"]
            == (len(holdings), None, None, None)
        )
        assert result[n, "specific"][-1] == approx(holdings[:, 0] @ holdings[:, 1])
    assert None not in result[5, "value"] and run_attribution() == {}


def test_population_stability_uses_exact_training_deciles():
    rng = np.random.default_rng(2)
    train, current = (
        np.column_stack([rng.normal(size=(203, 2)), rng.integers(3, size=203)])
        for _ in range(2)
    )
    current[:, 1] += 2
    dfs = (
        frame(
            [(day(30 + n % 2), *row) for n, row in enumerate(x.tolist())],
            FACTORS_SCHEMA,
        )
        for x in (train, current)
    )
    result = population_stability(*dfs, ["steady", "moved", "tied"]).collect()
    assert len(result) == 6
    for row in result:
        feature_index = ["steady", "moved", "tied"].index(row.feature)
        baseline, actual = (
            np.sort(train[:, feature_index]),
            current[row.month_start.month - 1 :: 2, feature_index],
        )
        bin_edges = baseline[[-(-k * 203 // 10) - 1 for k in range(1, 10)]]
        p, q = (
            (np.bincount(bin_edges.searchsorted(x), minlength=10) + 0.5) / (len(x) + 5)
            for x in (baseline, actual)
        )
        assert row[2:] == approx(
            (
                len(actual),
                (q - p) @ np.log(q / p),
                np.mean((actual < baseline[0]) | (actual > baseline[-1])),
            )
        )
        assert (row.psi > 1) == (row.feature == "moved")


def test_population_stability_is_empty_without_training_rows():
    assert (
        population_stability(
            frame([], FACTORS_SCHEMA),
            frame([(day(0), 1.0, 2.0, 3.0)], FACTORS_SCHEMA),
            ["tied"],
        ).collect()
        == []
    )


def test_order_statistics_are_exact_for_group_above_sort_limit():
    values = np.random.default_rng(3).normal(size=5000).round(2)
    df = frame([(0, value) for value in values.tolist()], "key int, value double")
    ranks = {"least": "1", "inner": "value_count DIV 3", "greatest": "value_count"}
    result = order_statistics(df, ["key"], "value", ranks, max_sorted_values=100)
    assert result.collect() == [(0, *np.sort(values)[[0, 1665, 4999]])]

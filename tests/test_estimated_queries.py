"""Tests for queries with no SQL equivalent, validated against brute-force references or on held-out dates."""

import numpy as np
import pytest
from pytest import approx

from panelspark.columns import PAIR_COLUMNS
from panelspark.plans import modeling, pairs, portfolios, research
from tests.brute_force import assert_within_rank_error, reference_engle_granger
from tests.support import data_folder, compute_expected_rows


@pytest.fixture(scope="module")
def data():
    return data_folder("sf0.01")


def compute_rank_correlation(signals) -> float:
    return signals[["alpha_signal", "fwd_return_5d"]].corr("spearman").iloc[0, 1]


def test_watchlist_pair_cointegration_matches_reference(spark, data):
    closes_by_pair = (
        compute_expected_rows("pair_closes", data)
        .to_pandas()
        .sort_values("trade_date")
        .groupby(list(PAIR_COLUMNS))
    )
    results = pairs.engle_granger(spark, data).collect()
    assert {
        row[:2]: row.day_count for row in results
    } == closes_by_pair.size().to_dict()
    tested_pairs = [row for row in results if row.tau is not None]
    assert len(tested_pairs) > 0.8 * len(results)
    for row in tested_pairs:
        closes = closes_by_pair.get_group(row[:2])
        assert (row.lag_count, row.tau) == approx(
            reference_engle_granger(closes.close_a.values, closes.close_b.values)
        )


def test_pair_scan_matches_reference_end_to_end(spark, data):
    features = compute_expected_rows("feature_matrix", data).to_pandas()
    closes = features.pivot(index="trade_date", columns="asset", values="close_price")
    correlations = (
        closes.tail(252)
        .ffill()
        .pct_change(fill_method=None)
        .corr()
        .rename_axis(index=None)
        .stack()
    )
    ranked_pairs = sorted(
        (pair for pair in correlations.index if pair[0] < pair[1]),
        key=lambda pair: (-correlations[pair].round(9), pair),
    )

    candidates = (
        research.pair_candidates(spark, data).orderBy("candidate_rank").collect()
    )
    assert [row[:2] for row in candidates] == ranked_pairs[:20]
    selected_pairs = research.pair_scan(spark, data).collect()
    significant_pairs = [
        row[:3] for row in candidates if row.pvalue is not None and row.pvalue < 0.05
    ]
    assert [row[:3] for row in selected_pairs] == significant_pairs[:5]

    signals = (
        research.pair_scan_signal(spark, data)
        .toPandas()
        .sort_values("trade_date")
        .groupby(list(PAIR_COLUMNS))
    )
    assert signals.ngroups == len(selected_pairs) == 5
    for row in selected_pairs:
        a, b = closes[[row.asset_a, row.asset_b]].dropna().to_numpy().T
        assert (row.day_count, row.hedge_ratio) == approx(
            (len(a), np.polyfit(b, a, 1)[0])
        )
        np.testing.assert_allclose(
            signals.get_group(row[:2]).spread, a - row.hedge_ratio * b, atol=1e-9
        )


def test_pair_overlay_respects_gross_exposure_limits(spark, data):
    weights = (
        research.pair_overlay_allocation(spark, data)
        .toPandas()
        .set_index(["trade_date", "asset"])
    )
    gross = weights.abs().groupby("trade_date").sum()
    assert weights.index.is_unique
    assert (
        0.15 < gross.overlay_weight.max() <= 0.3 + 1e-9
        and gross.weight.max() <= 1.5 + 1e-9
    )
    assert (
        weights.overlay_weight.groupby("trade_date").sum().abs().mean()
        < 0.1 * gross.overlay_weight.mean()
    )


def test_approx_correlated_pairs_have_high_recall_and_no_false_positives(spark, data):
    panel = compute_expected_rows("clean_panel", data).to_pandas()
    closes = panel.pivot(
        index="trade_date", columns="asset", values="close_price"
    ).tail(252)
    exact_correlations = (
        closes.replace(0, np.nan)
        .dropna(axis=1)
        .pct_change()
        .corr()
        .rename_axis(index=None)
        .stack()
    )
    true_pairs = {
        pair: value
        for pair, value in exact_correlations.items()
        if pair[0] < pair[1] and value >= 0.9
    }
    actual = {
        row[:2]: row.correlation
        for row in pairs.approx_correlated_pairs(spark, data).collect()
    }
    assert len(actual) >= 0.9 * len(true_pairs) > 0
    assert actual == approx({pair: true_pairs[pair] for pair in actual})


def test_approx_factor_statistics_are_within_error_bounds(spark, data):
    factors = compute_expected_rows("distinct_factors", data).to_pandas()
    quantiles = modeling.approx_feature_quantiles(spark, data).collect()
    assert len(quantiles) == 40
    for row in quantiles:
        assert_within_rank_error(
            factors[row.feature], row.quantile_value, row.percent_point / 100, 0.001
        )
    exact_ic = factors.corr("spearman", numeric_only=True).fwd_return_5d
    estimated = modeling.approx_rank_ic(spark, data).toPandas()
    np.testing.assert_allclose(estimated.ic, exact_ic[estimated.feature], atol=0.005)


def test_approx_quantile_cutoffs_are_within_rank_error(spark, data):
    for _, rows in (
        portfolios.approx_quantile_buckets(spark, data).toPandas().groupby("trade_date")
    ):
        assert_within_rank_error(rows.alpha_signal, rows.short_cut.iloc[0], 0.2, 0.005)
        assert_within_rank_error(rows.alpha_signal, rows.long_cut.iloc[0], 0.8, 0.005)


def test_trained_model_meets_ic_target_and_beats_baseline(spark, data):
    report = modeling.train_return_model(spark, data).collect()
    assert sorted(row.split_name for row in report) == ["test", "train", "val"]
    assert all(row.ic >= 0.25 and row.rmse < row.baseline_rmse for row in report)


def test_reloaded_model_scores_every_row(spark, data):
    signals = modeling.saved_model_scoring(spark, data).toPandas()
    assert np.isfinite(signals.alpha_signal).sum() == len(
        compute_expected_rows("distinct_factors", data)
    )
    assert compute_rank_correlation(signals[signals.split_name == "test"]) >= 0.25

"""End-to-end tests of the model training and pair selection queries on the sample tables."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from panelspark.jobs.research import ArtifactPaths
from panelspark.plans import modeling, pairs, research
from panelspark.sources.stores import Store
from tests.brute_force import reference_backtest_metrics, reference_spread_positions
from tests.support import data_folder, compute_expected_rows


@pytest.fixture
def run(spark):
    return lambda query, *args: query(spark, data_folder("sf0.01"), *args).toPandas()


def compute_rank_correlation(signals) -> float:
    return signals[["alpha_signal", "fwd_return_5d"]].corr("spearman").iloc[0, 1]


def join_market_data(signals_df, artifacts: ArtifactPaths) -> pd.DataFrame:
    market_df = artifacts.features.read().select(
        "asset", "trade_date", "ann_vol_21d", "fwd_return_1d"
    )
    return signals_df.toPandas().merge(market_df.toPandas())


def test_permutation_importance(run):
    result = run(modeling.permutation_importance).sort_values("importance_rank")
    assert result.importance_rank.tolist() == list(range(1, 9))
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.iloc[0] > 0
        and (result.importance == 0).any()
    )


def test_walk_forward_signals(run):
    result = run(modeling.walk_forward_signals)
    assert (
        sorted(result.fold.unique()) == [1, 2, 3, 4]
        and not result.duplicated(["asset", "trade_date"]).any()
    )
    assert compute_rank_correlation(result) >= 0.2


def test_model_tuning(run):
    result = run(modeling.model_tuning)
    assert result.candidate.tolist() == [1, 2, 3, 4] and (result.val_ic >= 0.25).all()
    assert (
        result.is_best.tolist()
        == result.test_rmse.notna().tolist()
        == (result.val_rmse == result.val_rmse.min()).tolist()
    )
    assert result.val_rmse.min() < result.baseline_rmse.min()


def test_signal_store_build(run):
    result = run(research.signal_store_build).sort_values(["asset", "trade_date"])
    assert len(result) == len(
        compute_expected_rows("feature_matrix", data_folder("sf0.01"))
    )
    expected_smoothed = (
        result.groupby("asset").alpha_signal.rolling(5, min_periods=1).mean()
    )
    np.testing.assert_allclose(
        result.alpha_signal_smoothed, expected_smoothed, atol=1e-9
    )
    train = result[result.split_name == "train"]
    assert (
        (train.alpha_signal - train.fwd_return_5d) ** 2
    ).mean() < train.fwd_return_5d.var(ddof=0)
    assert compute_rank_correlation(result[result.split_name != "train"]) >= 0.05


def test_top_features(run):
    result = run(research.top_features).sort_values("importance_rank")
    assert (
        result.importance_rank.tolist() == list(range(1, 16))
        and result.feature.is_unique
    )
    assert (
        result.importance.is_monotonic_decreasing
        and not result.feature.str.contains("^fwd|_price$|^volume$").any()
    )


def test_holdout_backtest(spark, run, tmp_path):
    result = run(research.holdout_backtest, str(tmp_path)).set_index("split_name")
    assert (
        result.last_date["train"]
        < result.first_date["val"]
        <= result.last_date["val"]
        < result.first_date["test"]
    )
    assert result.sharpe["train"] > 0 and result.avg_turnover.between(0, 1.5).all()
    artifacts = ArtifactPaths(spark, str(tmp_path))
    for split_name, signals in join_market_data(
        artifacts.signals.read(), artifacts
    ).groupby("split_name"):
        expected = reference_backtest_metrics(signals)
        assert result.loc[split_name, list(expected)].to_dict() == approx(expected)


def test_research_run(run):
    result = run(research.research_run)
    expected_features = compute_expected_rows(
        "feature_store_build", data_folder("sf0.01")
    )
    assert sorted(result.scenario) == ["Daily", "Weekly", "Weekly_Smoothed"]
    assert set(zip(result.feature_rows, result.day_count)) == {
        (len(expected_features), len(expected_features["trade_date"].unique()))
    }


def test_pair_overlay_backtest(run):
    result = run(research.pair_overlay_backtest).set_index("scenario")
    expected_daily = (
        compute_expected_rows("scenario_comparison", data_folder("sf0.01"))
        .to_pandas()
        .set_index("scenario")
        .loc["Daily"]
    )
    for metric in ("day_count", "sharpe", "total_return", "avg_turnover"):
        assert result[metric]["Base"] == approx(expected_daily[metric])
    assert result.total_return["With_Overlay"] != result.total_return["Base"]


def test_research_rerun(spark, run, tmp_path, monkeypatch):
    original_replace = Store.replace
    written_paths = []
    monkeypatch.setattr(
        Store,
        "replace",
        lambda store, df: written_paths.append(store.path)
        or original_replace(store, df),
    )
    result = run(research.research_rerun, str(tmp_path))
    artifacts = ArtifactPaths(spark, str(tmp_path))
    signals = artifacts.signals.read().toPandas()
    dates = sorted(set(signals.trade_date))
    train, val = (signals[signals.split_name == name] for name in ("train", "val"))
    assert sorted(result.importance_rank) == list(range(1, 33))
    assert result.drop(
        columns=["feature", "importance", "importance_rank"]
    ).drop_duplicates().to_dict("records") == [
        {
            "train_end": dates[len(dates) // 2 - 1],
            "val_end": dates[3 * len(dates) // 4 - 1],
            "train_rows": len(train),
            "val_rows": len(val),
            "baseline_rmse": approx(train.fwd_return_5d.std(ddof=0)),
            "train_rmse": approx(
                ((train.alpha_signal - train.fwd_return_5d) ** 2).mean() ** 0.5
            ),
            "val_rmse": approx(
                ((val.alpha_signal - val.fwd_return_5d) ** 2).mean() ** 0.5
            ),
            "val_ic": approx(compute_rank_correlation(val)),
        }
    ]
    assert [
        written_paths.count(store.path)
        for store in (
            artifacts.features,
            artifacts.pairs,
            artifacts.signals,
            artifacts.metrics,
        )
    ] == [1, 1, 2, 2]
    assert artifacts.signals.superseded() == artifacts.metrics.superseded() == []


def test_named_signal_backtest(spark, run, tmp_path):
    report = run(research.named_signal_backtest, str(tmp_path))
    artifacts = ArtifactPaths(spark, str(tmp_path))
    external_signals = (
        compute_expected_rows("signal_join", data_folder("sf0.01")).to_pandas().dropna()
    )
    signals = (
        artifacts.signals.read()
        .toPandas()
        .rename(columns={"alpha_signal": "model"})
        .query("split_name != 'train'")
    )
    signals = signals.merge(
        external_signals.rename(columns={"alpha_signal": "outside"})
    )
    scores_by_date = signals.groupby("trade_date")[["outside", "model"]]
    signals["blend"] = (
        scores_by_date.transform(lambda x: (x - x.mean()) / (x.std() + 1e-9))
        .fillna(0)
        .mean(axis=1)
    )
    assert sorted(report.signal_name) == ["blend", "model", "outside"]
    for signal_name, actual in report.set_index("signal_name").iterrows():
        expected = {
            "row_count": len(signals),
            "ic": compute_rank_correlation(
                signals.assign(alpha_signal=signals[signal_name])
            ),
        }
        expected |= reference_backtest_metrics(signals, signal_name)
        assert actual[list(expected)].to_dict() == approx(expected)
        assert (
            len(pd.read_parquet(tmp_path / signal_name / "timelines"))
            == actual.day_count
            == signals.trade_date.nunique()
        )


def test_out_of_sample_pairs(spark, run, tmp_path):
    result = run(pairs.out_of_sample_pairs, 0.6, 5, str(tmp_path)).sort_values(
        "trade_date"
    )
    bars = compute_expected_rows("dedup_bars", data_folder("sf0.01")).to_pandas()
    closes = bars.pivot(index="trade_date", columns="asset", values="close_price")
    closes = closes[[day.weekday() < 5 for day in closes.index]]
    formation_end = closes.index[3 * len(closes) // 5 - 1]
    selected_pairs = Store(spark, str(tmp_path)).read().collect()
    assert (
        0 < len(selected_pairs) <= 5
        and set(result.formation_end) == {formation_end}
        and (result.pvalue < 0.05).all()
    )
    for pair in selected_pairs:
        spread = (
            closes[pair.asset_a] - pair.hedge_ratio * closes[pair.asset_b]
        ).dropna()
        zscore = (
            (spread - spread.rolling(63).mean()) / (spread.rolling(63).std() + 1e-9)
        )[spread.index > formation_end]
        pair_rows = result[
            (result.asset_a == pair.asset_a) & (result.asset_b == pair.asset_b)
        ]
        assert pair_rows.zscore.tolist() == approx(zscore.tolist(), abs=1e-7)
        assert pair_rows.pair_position.tolist() == reference_spread_positions(
            zscore.tolist()
        )
        assert pair_rows.spread_gain.tolist() == approx(
            (pair_rows.pair_position.shift() * pair_rows.spread.diff())
            .fillna(0)
            .tolist()
        )

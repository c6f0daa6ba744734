import dataclasses
import shutil

import pandas as pd
import pytest
from pytest import approx

from panelspark.__main__ import main
from panelspark.jobs import research
from panelspark.jobs.research import ArtifactPaths, ResearchConfig, run_research
from panelspark.operators.model import ModelConfig, ReturnModel
from panelspark.operators.weights import BacktestConfig
from tests.brute_force import reference_backtest_metrics
from tests.support import (
    Stopped,
    assert_same_rows,
    data_folder,
    make_random_walk,
    weekday,
)

CONFIG = ResearchConfig(model=ModelConfig(max_trees=3, min_leaf_rows=10))
ASSETS, DAYS = 8, 330


def stop(*_):
    raise Stopped


@pytest.fixture(scope="module")
def prices(tmp_path_factory):
    folder = tmp_path_factory.mktemp("prices")
    for asset_id in range(ASSETS):
        close = (
            make_random_walk(asset_id // 2, DAYS)
            + make_random_walk(asset_id + 50, DAYS) % 0.5
        )
        columns = {
            "Open": close,
            "High": close + 1,
            "Low": close - 1,
            "Close": close,
            "Volume": 100 * close,
        }
        pd.DataFrame({"Date": map(weekday, range(DAYS)), **columns}).to_csv(
            folder / f"Asset_{asset_id}.csv", index=False
        )
    (folder / "Asset_bad.csv").write_text("Date,Close\n")
    return str(folder)


@pytest.fixture(scope="module")
def resumed_run(spark, prices, tmp_path_factory):
    """Interrupt a research run in its third stage, then resume it."""
    folder = str(tmp_path_factory.mktemp("run"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(research, "summarize_performance", stop)
        run_research(spark, prices, folder, CONFIG)
    versions = [
        store.version()
        for store in (
            ArtifactPaths(spark, folder).features,
            ArtifactPaths(spark, folder).signals,
        )
    ]
    return folder, run_research(spark, prices, folder, CONFIG).collect(), versions


def test_resumed_run_skips_completed_stages_and_writes_no_duplicates(
    spark, resumed_run
):
    artifacts = ArtifactPaths(spark, resumed_run[0])
    assert [artifacts.features.version(), artifacts.signals.version()] == resumed_run[2]
    assert (
        artifacts.signals.read().count()
        == artifacts.smoothed_signals.read().count()
        == ASSETS * (DAYS - 257)
    )
    assert artifacts.weights.read().count() == 3 * ASSETS * (DAYS - 257)


def test_run_summary_is_consistent_with_stores(resumed_run):
    assert sorted(row.scenario for row in resumed_run[1]) == [
        "Daily",
        "Weekly",
        "Weekly_Smoothed",
    ]
    for row in resumed_run[1]:
        assert (row.feature_rows, row.day_count) == (ASSETS * (DAYS - 257), DAYS - 257)
        assert row.pair_count >= ASSETS // 2
        assert row.relative_return == approx(row.total_return - row.benchmark_return)
        assert 0 < row.avg_turnover <= 1.5 and row.max_drawdown <= row.avg_drawdown


def test_metrics_match_reference_backtest_of_stored_signals(spark, resumed_run):
    artifacts = ArtifactPaths(spark, resumed_run[0])
    scores_pdf = (
        artifacts.smoothed_signals.read()
        .toPandas()
        .merge(artifacts.features.read().toPandas())
    )
    for result in resumed_run[1]:
        scenario = CONFIG.scenarios[result.scenario]
        expected = reference_backtest_metrics(
            scores_pdf, scenario.signal_column, scenario.is_weekly
        )
        assert {name: result[name] for name in expected} == approx(expected)


@pytest.mark.parametrize(
    "change, stages",
    [
        ({}, []),
        ({"pair_count": 2}, ["find_pairs"]),
        ({"train_ratio": 0.5}, ["build_signal_stores", "backtest_signals"]),
        (
            None,
            [
                "build_feature_store",
                "build_signal_stores",
                "backtest_signals",
                "find_pairs",
            ],
        ),
    ],
    ids=["nothing", "pairs", "ratios", "prices"],
)
def test_rerun_executes_only_invalidated_stages(
    spark, prices, resumed_run, tmp_path, change, stages
):
    output_dir = shutil.copytree(resumed_run[0], tmp_path / "run")
    prices = shutil.copytree(prices, tmp_path / "prices")
    if change is None:
        (prices / "Asset_bad.csv").write_text("Date,Open,Close\n")
    executed_stages = []
    with pytest.MonkeyPatch.context() as patch:
        for name in (
            "build_feature_store",
            "build_signal_stores",
            "backtest_signals",
            "find_pairs",
        ):
            patch.setattr(
                research, name, lambda *_, name=name: executed_stages.append(name)
            )
        run_research(
            spark,
            str(prices),
            str(output_dir),
            dataclasses.replace(CONFIG, **change or {}),
        )
    assert executed_stages == stages


def test_saved_model_reproduces_stored_signals(spark, resumed_run):
    artifacts = ArtifactPaths(spark, resumed_run[0])
    columns = ("asset", "trade_date", "alpha_signal")
    rescored = ReturnModel(artifacts.model.load()).score(artifacts.features.read())
    assert_same_rows(
        rescored.select(*columns), artifacts.signals.read().select(*columns)
    )


def test_reports_are_written(spark, resumed_run):
    artifacts = ArtifactPaths(spark, resumed_run[0])
    assert artifacts.rejected_files.read().collect() == [
        ("Asset_bad.csv", "Open,High,Low,Volume")
    ]
    assert artifacts.quality.read().first().row_count == ASSETS * DAYS
    assert [
        report.read().count()
        for report in (artifacts.coverage, artifacts.accuracy, artifacts.importance)
    ] == [ASSETS, 3, 32]


def test_scenario_with_unknown_signal_column_raises(spark, resumed_run):
    config = dataclasses.replace(
        CONFIG, scenarios={"typo": BacktestConfig(signal_column="alpha")}
    )
    with pytest.raises(ValueError, match="'alpha'"):
        research.backtest_signals(ArtifactPaths(spark, resumed_run[0]), config)


def test_interrupted_fresh_run_does_not_reuse_stale_stages(
    spark, prices, resumed_run, tmp_path, monkeypatch
):
    shutil.copytree(resumed_run[0], tmp_path, dirs_exist_ok=True)
    monkeypatch.setattr(research, "build_feature_store", stop)
    for resume in (False, True):
        with pytest.raises(Stopped):
            run_research(spark, prices, str(tmp_path), CONFIG, resume)


def test_cli_research_and_query_commands(spark, prices, resumed_run, tmp_path, capsys):
    main(
        [
            "research",
            prices,
            str(shutil.copytree(resumed_run[0], tmp_path / "run")),
            "--train-ratio",
            "0.5",
        ]
    )
    assert "Weekly_Smoothed" in capsys.readouterr().out
    main(
        [
            "query",
            "prices.data_quality",
            data_folder("sf0.001"),
            "--output",
            str(tmp_path / "quality"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "quality")).count() == 1
    with pytest.raises(SystemExit):
        main(["query", "prices.unknown", data_folder("sf0.001")])

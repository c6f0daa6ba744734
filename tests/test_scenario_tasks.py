from panelspark.operators import weights
from panelspark.operators.weights import BacktestConfig, build_portfolios
from tests.support import day, frame


def test_partition_count_scales_with_total_scenario_rows(spark, monkeypatch):
    num_assets = 4 * spark.sparkContext.defaultParallelism
    rows = [(str(n), day(0), float(n), 0.2) for n in range(num_assets)]
    scores = frame(
        rows, "asset string, trade_date date, alpha_signal double, ann_vol_21d double"
    )
    monkeypatch.setattr(weights, "_SCENARIO_ROWS_PER_TASK", 4)
    portfolios = build_portfolios(
        scores, {"narrow": BacktestConfig(0.1), "broad": BacktestConfig(0.4)}
    )
    assert (portfolios.rows.rdd.getNumPartitions(), portfolios.rows.count()) == (
        num_assets // 2,
        2 * num_assets,
    )

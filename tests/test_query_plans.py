"""Test the physical plan properties that determine query scalability."""

import re

import pytest

from panelspark.plans import features, pairs, portfolios, prices
from tests.support import data_folder


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query, *columns):
        result = query(spark, data_folder("sf0.001"))
        result.select(*(columns or result.columns)).explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning columns of each hash shuffle, ordered from the scan upwards."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ][::-1]


def test_deduplicates_before_shuffling_by_asset(plan_of):
    plan = plan_of(prices.clean_panel)
    assert extract_shuffle_keys(plan) == ["asset, trade_date", "asset"]
    assert "partial_min_by" in plan and "received_at" not in plan


def test_features_run_in_jvm_and_shuffle_only_aggregates_by_date(plan_of):
    plan = plan_of(features.feature_matrix)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SortMergeJoin|SinglePartition", plan
    )
    assert "windowspecdefinition(trade_date" not in plan
    assert re.search(r"Exchange hashpartitioning\(trade_date.*\n.*HashAggregate", plan)


def test_column_pruning_skips_unused_factors(plan_of):
    plan = plan_of(features.feature_matrix, "asset", "trade_date", "close_price")
    assert not re.search("_block_|_gain|_true_range", plan)


@pytest.mark.parametrize(
    "query", [portfolios.daily_weights, portfolios.exposure_diagnostics]
)
def test_position_sizing_avoids_windows_and_asset_shuffles(plan_of, query):
    plan = plan_of(query)
    assert "Window" not in plan and "asset" not in " ".join(extract_shuffle_keys(plan))


def test_all_pair_windows_share_one_shuffle(plan_of):
    plan = plan_of(pairs.pair_threshold_sweep)
    assert re.search(
        r"Exchange hashpartitioning\(asset_a#\d+, asset_b#\d+, \d+\), REPARTITION", plan
    )
    assert "Window" not in plan[plan.index("Exchange") : plan.index("Join")]
    assert "remark" not in plan

import dataclasses

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from panelspark.operators import preprocessing
from panelspark.operators.calendar import SplitBounds, split_bounds
from panelspark.operators.model import ModelConfig, ReturnModel, fit_return_model
from panelspark.sources.scratch import materialize
from panelspark.sources.stores import ModelStore
from tests.support import INF, assert_same_rows, column, day, frame, weekday

SMALL_CONFIG = ModelConfig(max_depth=3, max_trees=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data whose label is a U-shaped function of one factor, which a linear model cannot learn."""
    rng, num_rows = np.random.default_rng(0), 4000
    predictor = rng.normal(size=num_rows)
    label = 0.02 * np.abs(predictor) + rng.normal(0, 0.005, num_rows)
    pdf = pd.DataFrame(
        {
            "asset": [f"A{n % 80}" for n in range(num_rows)],
            "trade_date": [weekday(n // 80) for n in range(num_rows)],
            "cause": np.where(rng.random(num_rows) < 0.05, np.nan, 1e6 * predictor),
            "noise": rng.normal(size=num_rows),
            "constant": 0.1,
            "unknown": np.nan,
            "close_price": label,
            "fwd_return_1d": label,
            "fwd_return_5d": np.where(np.arange(num_rows) % 50 == 0, np.nan, label),
        }
    )
    return materialize(spark.createDataFrame(pdf), "planted")


@pytest.fixture(scope="module")
def bounds(planted):
    return split_bounds(planted)


@pytest.fixture(scope="module")
def model(planted, bounds):
    return fit_return_model(bounds.train(planted))


@pytest.mark.parametrize(
    "dates, ratios, expected",
    [
        (10, (0.6, 0.2), ["train"] * 6 + ["val"] * 2 + ["test"] * 2),
        (10, (0.7, 0.1), ["train"] * 7 + ["val"] + ["test"] * 2),
        (2, (0.6, 0.2), ["train", "test"]),
        (1, (0.6, 0.2), ["test"]),
    ],
)
def test_dates_are_split_by_exact_ratios(dates, ratios, expected):
    df = frame([("A", day(n)) for n in range(dates)], "asset string, trade_date date")
    bounds = split_bounds(df, *ratios)
    assert column(bounds.label(df), "split_name") == expected
    split_filters = {"train": bounds.train, "val": bounds.val, "test": bounds.test}
    assert all(
        split_filter(df).count() == expected.count(name)
        for name, split_filter in split_filters.items()
    )


def test_scaling_uses_exact_median_and_imputed_values():
    train = frame(
        [(x, 0.1, None) for x in (1.0, 2.0, 3.0, 10.0, None, INF)],
        "x double, flat double, absent double",
    )
    x_scaling, constant_scaling, null_scaling = preprocessing.fit_scaling(
        train, train.columns
    )
    imputed = np.array([1, 2, 3, 10, 2.5, 2.5])
    assert (x_scaling.median, x_scaling.mean, x_scaling.scale) == approx(
        (2.5, imputed.mean(), imputed.std())
    )
    scaled = preprocessing.standardize(
        train, [x_scaling, constant_scaling, null_scaling]
    )
    assert scaled.select("flat", "absent").distinct().collect() == [(0, None)]


def test_features_exclude_keys_prices_and_labels(model):
    assert model.features == ["cause", "noise", "constant", "unknown"]


def test_first_tree_has_unit_weight_and_later_trees_fit_twice_the_residual():
    rows = [
        (f"A{n}", day(0), n % 2, n // 2 % 2, 10.0 * (n % 2) + n // 2 % 2)
        for n in range(8)
    ]
    train = frame(
        rows,
        "asset string, trade_date date, strong int, weak int, fwd_return_5d double",
    )
    fitted_model = fit_return_model(
        train, ModelConfig(max_depth=1, max_trees=2, min_leaf_rows=1, holdout_share=0)
    )
    assert fitted_model.trees.treeWeights == [1, 0.05]
    assert column(fitted_model.score(train), "alpha_signal")[:4] == approx(
        [0.45, 10.45, 0.55, 10.55]
    )


def test_reloaded_model_produces_identical_scores(spark, planted, model, tmp_path):
    ModelStore(spark, str(tmp_path)).save(model.pipeline)
    rescored = ReturnModel(ModelStore(spark, str(tmp_path)).load()).score(planted)
    assert_same_rows(rescored, model.score(planted), tolerance=0)
    assert_same_rows(
        model.pipeline.transform(planted).select(rescored.columns),
        rescored,
        tolerance=0,
    )
    assert rescored.where("abs(alpha_signal) < 1").count() == planted.count()


def test_empty_training_set_returns_none_and_small_set_predicts_mean(planted):
    assert fit_return_model(SplitBounds(None, None).train(planted)) is None
    small_df = planted.where("asset = 'A1'")
    mean_label = np.mean(
        column(small_df.where(f"NOT {ModelConfig().is_held_out}"), "fwd_return_5d")
    )
    assert column(fit_return_model(small_df).score(small_df), "alpha_signal") == approx(
        [mean_label] * 50
    )

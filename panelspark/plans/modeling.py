"""Queries that preprocess the ``labelled_factors`` table, and train, tune and explain the return model on it."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import KEY_COLUMNS, SIGNAL_COLUMN
from panelspark.functions.frames import create_empty_df, with_columns
from panelspark.functions.scalars import date
from panelspark.jobs.research import ArtifactPaths, train_and_score
from panelspark.operators import preprocessing, validation
from panelspark.operators.calendar import split_bounds
from panelspark.operators.evaluation import approximate_factor_ic
from panelspark.operators.importance import IMPORTANCE_SCHEMA, shuffle_importance
from panelspark.operators.model import (
    ModelConfig,
    ReturnModel,
    fit_return_model,
    score_or_empty,
)
from panelspark.operators.quantiles import approximate_percentiles
from panelspark.sources.scratch import materialize, scratch_path
from panelspark.sources.tables import read_distinct

_TARGET = ModelConfig().target
_PARAM_GRID = tuple(itertools.product((3, 6), (0.05, 0.1)))


def _read_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_distinct(spark, data_dir, "labelled_factors")


def _materialize_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_read_factors(spark, data_dir), "labelled-factors")


def validation_importance(df: DataFrame) -> DataFrame:
    """Fit the model on a materialized table's training split and compute permutation importance on its validation split."""
    bounds = split_bounds(df)
    model = fit_return_model(bounds.train(df))
    return (
        shuffle_importance(model, bounds.val(df))
        if model
        else create_empty_df(df.sparkSession, IMPORTANCE_SCHEMA)
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a split: the first 60% of dates to train, the next 20% to validation and the rest to test."""
    keys_df = _read_factors(spark, data_dir).select(*KEY_COLUMNS).distinct()
    bounds = split_bounds(keys_df)
    split_df = with_columns(
        bounds.label(keys_df),
        train_end=date(bounds.train_end),
        val_end=date(bounds.val_end),
    )
    return split_df.where("train_end IS NOT NULL")


def standardized_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute and scale the factors using statistics from the training split, and write those statistics to ``output``."""
    df = _materialize_factors(spark, data_dir)
    bounds = split_bounds(df)
    feature_columns = preprocessing.infer_feature_columns(df)
    scaling_params = preprocessing.fit_scaling(bounds.train(df), feature_columns)
    artifacts = ArtifactPaths(spark, output or scratch_path(spark, "scaling-run"))
    artifacts.scaling.replace(preprocessing.scaling_table(spark, scaling_params))
    return preprocessing.standardize(bounds.label(df), scaling_params).select(
        *KEY_COLUMNS, "split_name", *feature_columns
    )


def factor_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, mean and scale that :func:`standardized_factors` uses for each factor."""
    df = _materialize_factors(spark, data_dir)
    scaling_params = preprocessing.fit_scaling(
        split_bounds(df).train(df), preprocessing.infer_feature_columns(df)
    )
    return preprocessing.scaling_table(spark, scaling_params)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 1st, 25th, 50th, 75th and 99th percentiles of each factor."""
    df = _read_factors(spark, data_dir)
    return approximate_percentiles(
        df, preprocessing.infer_feature_columns(df), (1, 25, 50, 75, 99)
    )


def approx_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's rank correlation with the label without sorting."""
    df = _read_factors(spark, data_dir)
    return approximate_factor_ic(df, preprocessing.infer_feature_columns(df), _TARGET)


def train_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model, save it with its signals and feature importances, and return its accuracy metrics per split."""
    artifacts = ArtifactPaths(spark, scratch_path(spark, "model-run"))
    artifacts.features.replace(_read_factors(spark, data_dir))
    train_and_score(artifacts)
    return validation.accuracy_by_split(artifacts.signals.read())


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then reload it and write its predictions to the signal store."""
    df = _materialize_factors(spark, data_dir)
    artifacts = ArtifactPaths(spark, scratch_path(spark, "scoring-run"))
    bounds = split_bounds(df)
    if fitted_model := fit_return_model(bounds.train(df)):
        artifacts.model.save(fitted_model.pipeline)
    loaded_model = (
        ReturnModel(artifacts.model.load()) if artifacts.model.exists() else None
    )
    artifacts.signals.replace(
        score_or_empty(loaded_model, bounds.label(df)).select(
            *KEY_COLUMNS, "split_name", _TARGET, SIGNAL_COLUMN
        )
    )
    return artifacts.signals.read()


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the model's validation score when each factor is permuted."""
    return validation_importance(_materialize_factors(spark, data_dir))


def walk_forward_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate out-of-sample signals from four walk-forward folds with an expanding training window."""
    return validation.walk_forward(_materialize_factors(spark, data_dir)).select(
        *KEY_COLUMNS, "fold", "train_end", _TARGET, SIGNAL_COLUMN
    )


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two tree depths and two learning rates on the validation split, then test and save the best model."""
    df = _materialize_factors(spark, data_dir)
    tuning_result = validation.tune_model(df, split_bounds(df), _PARAM_GRID)
    if tuning_result.best:
        ArtifactPaths(spark, scratch_path(spark, "tuning-run")).model.save(
            tuning_result.best.pipeline
        )
    return tuning_result.candidates

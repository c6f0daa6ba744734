"""The return model: median imputation, scaling and gradient-boosted trees in one MLlib pipeline."""

import contextlib
import itertools
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame

from panelspark.columns import KEY_COLUMNS, SIGNAL_COLUMN
from panelspark.functions.frames import (
    select_columns,
    quote_identifier,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.scalars import finite_or_null
from panelspark.operators.boosting import Round, boosting_rounds
from panelspark.operators.cut_points import Binning, fit_binning, sampling_tasks
from panelspark.operators.preprocessing import (
    Scaling,
    fit_scaling,
    infer_feature_columns,
)
from panelspark.sources.tree_models import WeightedTree, as_mllib_model

_SCALED_PREFIX = "_scaled_"

_MAX_ORDERED_ROWS = 2_000_000

# As in MLlib, a tree's improvement is measured relative to the validation error, floored at this value.
_ERROR_FLOOR = 0.01
_MIN_TOLERANCE = 1e-15


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters for gradient boosting with squared error loss.

    A random ``holdout_share`` of the training rows is used for early stopping: boosting ends before ``max_trees`` once
    a tree reduces the validation error by less than ``min_gain`` of the label variance. A share of 0 disables this.

    ``learning_rate`` follows MLlib's convention. The first tree is fitted to the labels and has weight 1. Each later
    one is fitted to the gradient of the squared error, which is twice the residual, and has weight ``learning_rate``.
    """

    target: str = "fwd_return_5d"
    learning_rate: float = 0.05
    max_depth: int = 6
    max_trees: int = 400
    min_leaf_rows: int = 50
    max_bins: int = 255
    holdout_share: float = 0.1
    min_gain: float = 1e-4
    seed: int = 42

    def __post_init__(self):
        tree_params_valid = (
            self.max_depth >= 0
            and min(self.max_trees, self.min_leaf_rows) >= 1
            and self.max_bins >= 2
        )
        if not (tree_params_valid and 0 < self.learning_rate <= 1):
            raise ValueError(
                f"A model needs a rate in (0, 1], a depth, a tree, a row per leaf and two bins: {self}"
            )

    @property
    def is_held_out(self) -> str:
        """The SQL predicate that assigns a training row to the validation set."""
        return f"(pmod(xxhash64(asset, trade_date, {self.seed}), 1000) < {round(1000 * self.holdout_share)})"


def _with_feature_array(df: DataFrame, pipeline: PipelineModel, name: str) -> DataFrame:
    """Scale the features and pack them into an array column, which is several times faster than ``VectorAssembler``."""
    scaler, assembler, *_ = pipeline.stages
    scaled_columns = ", ".join(map(quote_identifier, assembler.getInputCols()))
    return select_columns(
        with_columns(scaler.transform(df), **{name: f"array({scaled_columns})"}),
        *df.columns,
        name,
    )


@dataclass(frozen=True)
class ReturnModel:
    """A fitted pipeline. It uses only built-in MLlib stages, so any Spark application can load a saved copy."""

    pipeline: PipelineModel

    @property
    def features(self) -> list[str]:
        return [
            name.removeprefix(_SCALED_PREFIX)
            for name in self.pipeline.stages[1].getInputCols()
        ]

    @property
    def trees(self) -> GBTRegressionModel:
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        """Add or replace ``alpha_signal``, a finite prediction for every row, including rows with missing features."""
        require_columns(df, self.features, "frame to score")
        assembled = self.with_inputs(df.drop(SIGNAL_COLUMN), "_inputs")
        scored = self.trees.transform(
            assembled.withColumn(
                self.trees.getFeaturesCol(), array_to_vector("_inputs")
            )
        )
        return select_columns(scored, *df.columns, SIGNAL_COLUMN)

    def with_inputs(self, df: DataFrame, name: str) -> DataFrame:
        """Add the preprocessed features as a single array column."""
        return _with_feature_array(df, self.pipeline, name)

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's normalized gain importance; 0 for features not used in any split."""
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )


def filter_labelled(df: DataFrame, target: str) -> DataFrame:
    """Return the rows with a finite, non-NULL label."""
    require_columns(df, [target], "model input")
    return df.where(f"{finite_or_null(quote_identifier(target))} IS NOT NULL")


def _build_preprocessing_pipeline(scalings: Sequence[Scaling]) -> PipelineModel:
    scaled_exprs = {
        _SCALED_PREFIX
        + scaling.feature: "0D" if scaling.median is None else scaling.expression
        for scaling in scalings
    }
    select_list = ", ".join(
        f"{sql} AS {quote_identifier(name)}" for name, sql in scaled_exprs.items()
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(scaled_exprs), outputCol="_features"),
        ]
    )


@contextlib.contextmanager
def _deterministic_layout(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Yield a small table repartitioned and sorted by key and cached within the context, or a large table unchanged.

    Row order affects floating-point rounding in the scaling, and therefore the bin of a value exactly on a cut point.
    That does not justify two extra copies of a large table, especially on a cluster, where partial sums are merged in
    nondeterministic order anyway.
    """
    if count > _MAX_ORDERED_ROWS:
        yield rows
        return
    ordered = rows.repartition(
        sampling_tasks(count), *KEY_COLUMNS
    ).sortWithinPartitions(*KEY_COLUMNS)
    try:
        yield ordered.persist()
    finally:
        ordered.unpersist()


def _apply_early_stopping(rounds: Iterable[Round], tolerance: float) -> Iterator[Round]:
    """Yield boosting rounds, stopping before the first whose relative validation improvement is below ``tolerance``."""
    previous_error = None
    for current_round in rounds:
        error = current_round.held_out_error
        if previous_error is not None and previous_error - error < tolerance * max(
            error, _ERROR_FLOOR
        ):
            return
        previous_error = error
        yield current_round


def _boost(
    rows: DataFrame,
    binnings: Sequence[Binning],
    row_count: int,
    config: ModelConfig,
    label_variance: float,
) -> GBTRegressionModel:
    tolerance = max(
        config.min_gain * min(label_variance / _ERROR_FLOOR, 1.0), _MIN_TOLERANCE
    )
    step_size, trees = 2 * config.learning_rate, []
    rounds = boosting_rounds(
        rows, binnings, row_count, step_size, config.max_depth, config.min_leaf_rows
    )
    with contextlib.closing(rounds):
        for tree, moments, _ in _apply_early_stopping(
            itertools.islice(rounds, config.max_trees), tolerance
        ):
            target_scale, weight = (2, config.learning_rate) if trees else (1, 1.0)
            splits = {
                node: (index, binnings[index].cuts[cut_index])
                for node, (index, cut_index) in tree.splits.items()
            }
            target_moments = {
                leaf: stats * (1, target_scale, target_scale**2)
                for leaf, stats in moments.items()
            }
            trees.append(WeightedTree(splits, target_moments, weight))
    return as_mllib_model(
        rows.sparkSession,
        trees,
        len(binnings),
        featuresCol="_features",
        labelCol=config.target,
        predictionCol=SIGNAL_COLUMN,
        stepSize=float(config.learning_rate),
        maxDepth=config.max_depth,
        maxIter=config.max_trees,
        minInstancesPerNode=config.min_leaf_rows,
        maxBins=config.max_bins,
        seed=config.seed,
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled ``rows``, with the preprocessing, statistics and config shared by all models trained on them."""

    rows: DataFrame
    row_count: int
    binnings: Sequence[Binning]
    config: ModelConfig
    label_variance: float

    def fit(self, excluded_features: Collection[str] = ()) -> ReturnModel:
        """Fit a model on all features except ``excluded_features``."""
        binnings = [
            binning
            for binning in self.binnings
            if binning.scaling.feature not in excluded_features
        ]
        if not binnings:
            raise ValueError(
                f"The model input has no feature columns besides {list(excluded_features)}."
            )
        scalings = [binning.scaling for binning in binnings]
        columns = [*(scaling.feature for scaling in scalings), self.config.target]
        inputs = self.rows.selectExpr(
            *(
                f"double({quote_identifier(name)}) AS _{i}"
                for i, name in enumerate(columns)
            ),
            "_held_out",
        )
        trees = _boost(
            inputs, binnings, self.row_count, self.config, self.label_variance
        )
        return ReturnModel(
            PipelineModel([*_build_preprocessing_pipeline(scalings).stages, trees])
        )


def build_training_set(
    train: DataFrame, config: ModelConfig = ModelConfig()
) -> TrainingSet | None:
    """Select the labelled rows and fit their feature scaling and cut points. Return None if no rows are labelled."""
    features = infer_feature_columns(train, config.target)
    if not features:
        raise ValueError(
            f"The model input has no feature columns among {train.columns}."
        )
    rows = select_columns(
        filter_labelled(train, config.target), *KEY_COLUMNS, *features, config.target
    )
    row_count, holdout_count, label_variance = aggregate_by(
        rows,
        [],
        rows="count(*)",
        held=f"count_if({config.is_held_out})",
        variance=f"var_pop({quote_identifier(config.target)})",
    ).first()
    if row_count == 0:
        return None

    rows = with_columns(
        rows, _held_out=config.is_held_out if holdout_count < row_count else "false"
    )
    train_count = row_count - holdout_count or row_count
    num_tasks = sampling_tasks(row_count)
    with _deterministic_layout(rows, row_count) as ordered:
        scalings = fit_scaling(ordered, features)
        train_split = ordered.where("NOT _held_out")
        binnings = fit_binning(
            train_split,
            scalings,
            config.target,
            train_count,
            config.max_bins,
            num_tasks,
            config.seed,
        )
    return TrainingSet(rows, row_count, binnings, config, label_variance)


def fit_return_model(
    train: DataFrame, config: ModelConfig = ModelConfig()
) -> ReturnModel | None:
    """Fit a model that predicts the target from the other numeric columns. Return None if no rows are labelled.

    Apart from rounding, the model does not depend on input order or partitioning. A large input is scanned several
    times and only its binned rows are cached, so it should be materialized first.
    """
    training_set = build_training_set(train, config)
    return training_set and training_set.fit()


def score_or_empty(model: ReturnModel | None, df: DataFrame) -> DataFrame:
    """Score ``df``, or return an empty DataFrame with the same output columns if ``model`` is None."""
    return (
        model.score(df)
        if model
        else with_columns(df.limit(0), **{SIGNAL_COLUMN: "double(NULL)"})
    )

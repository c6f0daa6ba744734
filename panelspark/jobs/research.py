"""Research pipeline stages that turn a folder of CSV files into features, signals, backtests and pairs.

Stages exchange data only through stores in a shared output folder, so each can also be run independently.
"""

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from panelspark.columns import (
    KEY_COLUMNS,
    PAIR_COLUMNS,
    SIGNAL_COLUMN,
    SMOOTHED_SIGNAL_COLUMN,
)
from panelspark.functions.frames import create_empty_df, select_columns, create_local_df
from panelspark.functions.scalars import date, double
from panelspark.operators.backtest import REBALANCING_SCENARIOS, Backtest, run_backtest
from panelspark.operators.calendar import SplitBounds, split_bounds
from panelspark.operators.cleaning import clean_bars
from panelspark.operators.features import FeatureConfig, build_features
from panelspark.operators.importance import IMPORTANCE_SCHEMA, shuffle_importance
from panelspark.operators.model import (
    ModelConfig,
    ReturnModel,
    fit_return_model,
    score_or_empty,
)
from panelspark.operators.pairs import Thresholds, pair_signals, scan_pairs
from panelspark.operators.performance import METRICS, summarize_performance
from panelspark.operators.profiling import assess_quality, coverage
from panelspark.operators.signals import join_stored_signals, with_smoothed_signal
from panelspark.operators.validation import accuracy_by_split
from panelspark.operators.weights import BacktestConfig
from panelspark.sources.listing import Listing
from panelspark.sources.price_files import (
    list_price_files,
    load_price_files,
    load_price_folder,
)
from panelspark.sources.scratch import materialize, scratch_scope
from panelspark.sources.stores import Journal, ModelStore, Store

log = logging.getLogger(__name__)


class ArtifactPaths:
    """The stores that hold each stage's results within an output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.journal = Journal(spark, f"{folder}/journal")
        # Always fully overwritten, so not partitioned by month: the sort would need the table's size again in disk space.
        self.features = Store(spark, f"{folder}/features", wide=True)
        self.model = ModelStore(spark, f"{folder}/model")
        self.signals = Store(spark, f"{folder}/signals", dated_by="trade_date")
        self.smoothed_signals = Store(
            spark, f"{folder}/smoothed_signals", dated_by="trade_date"
        )
        self.weights = Store(spark, f"{folder}/weights", ("scenario", *KEY_COLUMNS))
        self.timelines = Store(spark, f"{folder}/timelines", ("scenario", "trade_date"))
        self.metrics = Store(spark, f"{folder}/metrics", ["scenario"])
        self.pairs = Store(spark, f"{folder}/pairs", PAIR_COLUMNS)
        self.pair_signals = Store(
            spark, f"{folder}/pair_signals", (*PAIR_COLUMNS, "trade_date")
        )
        self.rejected_files = Store(
            spark, f"{folder}/reports/rejected_files", ["file_path"]
        )
        self.quality = Store(spark, f"{folder}/reports/quality", [])
        self.coverage = Store(spark, f"{folder}/reports/coverage", ["asset"])
        self.accuracy = Store(spark, f"{folder}/reports/accuracy", ["split_name"])
        self.scaling = Store(spark, f"{folder}/reports/scaling", ["feature"])
        self.split_gains = Store(spark, f"{folder}/reports/split_gains", ["feature"])
        self.importance = Store(spark, f"{folder}/reports/importance", ["feature"])
        self.summary = Store(spark, f"{folder}/reports/signal_summary", ["signal_name"])
        self.model_report = Store(spark, f"{folder}/reports/model", ["feature"])


@dataclass(frozen=True)
class ResearchConfig:
    """Configuration for all pipeline stages.

    ``strict`` fails on a rejected file, and ``outlier_z`` is the z-score threshold for masking price outliers.
    ``train_ratio`` and ``val_ratio`` are the fractions of dates used for training and validation. ``shuffles`` is the
    number of permutations per factor when computing permutation importance.
    """

    strict: bool = False
    outlier_z: float | None = None
    features: FeatureConfig = FeatureConfig()
    model: ModelConfig = ModelConfig()
    train_ratio: float = 0.6
    val_ratio: float = 0.2
    shuffles: int = 10
    smoothing_window: int = 5
    scenarios: Mapping[str, BacktestConfig] = field(
        default_factory=REBALANCING_SCENARIOS.copy
    )
    pair_count: int = 5
    thresholds: Thresholds = Thresholds()


def load_clean_prices(
    spark: SparkSession,
    folder: str,
    report_path: str,
    strict: bool = False,
    outlier_z: float | None = None,
) -> DataFrame:
    """Load a folder of CSV files as a clean panel, deduplicating dates by keeping the first row in each file."""
    return clean_bars(
        load_price_folder(spark, folder, report_path, strict), "row_no", outlier_z
    )


@scratch_scope()
def build_feature_store(
    prices: Listing, out: ArtifactPaths, config: ResearchConfig = ResearchConfig()
) -> None:
    """Load, profile and clean the listed price files, and store their feature matrix."""
    raw_df = materialize(
        load_price_files(prices, out.rejected_files.path, config.strict), "raw-bars"
    )
    out.quality.replace(assess_quality(raw_df))
    panel = materialize(clean_bars(raw_df, "row_no", config.outlier_z), "clean-panel")
    out.coverage.replace(coverage(panel))
    out.features.replace(build_features(panel, config.features))


def train_and_score(
    out: ArtifactPaths, config: ResearchConfig = ResearchConfig()
) -> tuple[ReturnModel | None, SplitBounds]:
    """Fit the model on the earliest dates of the feature store, save it, and store a signal for every row.

    Training rows are also scored and will inflate backtest results; use ``split_name`` to identify them.
    """
    features_df = out.features.read()
    bounds = split_bounds(features_df, config.train_ratio, config.val_ratio)
    model = fit_return_model(bounds.train(features_df), config.model)
    if not model:
        log.warning(
            "There are no signals, as the feature store at %s has no training labels.",
            out.features.path,
        )
    out.model.save(model and model.pipeline)
    gains = model.gain_shares().items() if model else ()
    out.split_gains.replace(
        create_local_df(out.spark, gains, "feature string, importance double")
    )
    scored_df = score_or_empty(model, bounds.label(features_df))
    out.signals.replace(
        select_columns(
            scored_df, *KEY_COLUMNS, "split_name", config.model.target, SIGNAL_COLUMN
        )
    )
    return model, bounds


def _build_model_report(out: ArtifactPaths, bounds: SplitBounds) -> DataFrame:
    """Return each factor's importance along with the model's split boundaries and accuracy metrics."""
    metrics_by_split = {
        row.split_name: row.asDict() for row in out.accuracy.read().collect()
    }
    train = metrics_by_split.get("train", {})
    val = metrics_by_split.get("val", {})
    return (
        out.importance.read()
        .where("importance IS NOT NULL")
        .selectExpr(
            "feature",
            f"{date(bounds.train_end)} AS train_end",
            f"{date(bounds.val_end)} AS val_end",
            f"{train.get('row_count', 0)}L AS train_rows",
            f"{val.get('row_count', 0)}L AS val_rows",
            f"{double(train.get('baseline_rmse'))} AS baseline_rmse",
            f"{double(train.get('rmse'))} AS train_rmse",
            f"{double(val.get('rmse'))} AS val_rmse",
            f"{double(val.get('ic'))} AS val_ic",
            "importance",
            "importance_rank",
        )
    )


@scratch_scope()
def build_signal_stores(
    out: ArtifactPaths, config: ResearchConfig = ResearchConfig()
) -> None:
    """Run :func:`train_and_score`, then store the smoothed signal, accuracy metrics and permutation importance."""
    model, bounds = train_and_score(out, config)
    signals_df = out.signals.read()
    target = config.model.target
    out.smoothed_signals.replace(
        with_smoothed_signal(signals_df, config.smoothing_window)
    )
    out.accuracy.replace(accuracy_by_split(signals_df, target))
    if model:
        val_df = bounds.val(out.features.read())
        out.importance.replace(
            shuffle_importance(
                model, val_df, target, config.shuffles, config.model.seed
            )
        )
    else:
        out.importance.replace(create_empty_df(out.spark, IMPORTANCE_SCHEMA))
    out.model_report.replace(_build_model_report(out, bounds))


@scratch_scope()
def backtest_signals(
    out: ArtifactPaths, config: ResearchConfig = ResearchConfig()
) -> None:
    """Join the stored features and signals, and store every scenario's weights, timeline and metrics."""
    columns = dict.fromkeys(
        scenario.signal_column for scenario in config.scenarios.values()
    )
    sources = {
        name: (
            out.smoothed_signals if name == SMOOTHED_SIGNAL_COLUMN else out.signals
        ).read()
        for name in columns
    }
    scored_df = join_stored_signals(out.features.read(), sources)
    write_backtest(out, run_backtest(scored_df, config.scenarios))


def write_backtest(out: ArtifactPaths, backtest: Backtest) -> None:
    """Store the weights, timelines and metrics of a backtest run."""
    out.weights.replace(backtest.weights())
    out.timelines.replace(backtest.timeline())
    out.metrics.replace(summarize_performance(out.timelines.read(), backtest.keys))


@scratch_scope()
def find_pairs(out: ArtifactPaths, config: ResearchConfig = ResearchConfig()) -> None:
    """Scan the feature store's closing prices for cointegrated pairs, and store them with their daily positions."""
    prices_df = out.features.read()
    out.pairs.replace(scan_pairs(prices_df, config.pair_count))
    out.pair_signals.replace(
        pair_signals(prices_df, out.pairs.read(), config.thresholds)
    )


def _compute_stage_signatures(prices: str, config: ResearchConfig) -> dict[str, str]:
    """Return a hash of each stage's inputs and settings, including those of its upstream stages."""
    feature_deps = prices, config.strict, config.outlier_z, config.features
    signal_deps = (
        feature_deps,
        config.model,
        config.train_ratio,
        config.val_ratio,
        config.shuffles,
        config.smoothing_window,
    )
    deps_by_stage = {
        "features": feature_deps,
        "signals": signal_deps,
        "backtests": (signal_deps, sorted(config.scenarios.items())),
        "pairs": (feature_deps, config.pair_count, config.thresholds),
    }
    return {
        stage: hashlib.sha256(repr(deps).encode()).hexdigest()
        for stage, deps in deps_by_stage.items()
    }


def run_research(
    spark: SparkSession,
    price_folder: str,
    output_folder: str,
    config: ResearchConfig = ResearchConfig(),
    resume: bool = True,
) -> DataFrame:
    """Run any outdated stages and return one row of results per scenario.

    A stage is skipped if it already completed with the same price files (by name, size and modification time) and the
    same settings, including those of its upstream stages. ``resume=False`` forces all stages to run.
    """
    out = ArtifactPaths(spark, output_folder)
    prices = list_price_files(spark, price_folder)
    stages = {
        "features": lambda: build_feature_store(prices, out, config),
        "signals": lambda: build_signal_stores(out, config),
        "backtests": lambda: backtest_signals(out, config),
        "pairs": lambda: find_pairs(out, config),
    }
    if not resume:
        out.journal.record(**dict.fromkeys(stages))
    completed = out.journal.read()
    signatures = _compute_stage_signatures(prices.signature(), config)
    for name, run_stage in stages.items():
        if completed.get(name) == signatures[name]:
            log.info("Keeping the finished stage %s.", name)
            continue
        log.info("Running the stage %s.", name)
        # Invalidate the signature first, since a failure could leave the stage's stores partially updated.
        out.journal.record(**{name: None})
        run_stage()
        out.journal.record(**{name: signatures[name]})
    return out.metrics.read().selectExpr(
        "scenario",
        f"{out.features.read().count()}L AS feature_rows",
        f"{out.pairs.read().count()} AS pair_count",
        "benchmark_return",
        *METRICS,
    )

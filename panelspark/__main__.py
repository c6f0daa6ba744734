"""Command-line interface: ``python -m panelspark`` with ``research``, ``sync``, ``backtest`` or ``query``."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelspark.jobs.folder_sync import FolderFeatureStore
from panelspark.jobs.research import ResearchConfig, run_research
from panelspark.jobs.signal_backtest import backtest_stored_signal
from panelspark.operators.weights import BacktestConfig
from panelspark.session import build_session


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"panelspark.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"panelspark.plans has no query {name!r}"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelspark", description="Quantitative equity research on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or else this machine",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    research = subparsers.add_parser(
        "research", help="go from CSV files to features, signals, backtests and pairs"
    )
    research.add_argument("price_folder", help="the folder of Asset_*.csv files")
    research.add_argument(
        "output_folder", help="where the stores go; a stopped run resumes from it"
    )
    research.add_argument(
        "--fresh", action="store_true", help="run finished stages again"
    )
    research.add_argument(
        "--train-ratio",
        type=float,
        default=0.6,
        help="the share of dates that train the model",
    )
    research.add_argument(
        "--val-ratio",
        type=float,
        default=0.2,
        help="the share of dates that validate it",
    )
    research.add_argument(
        "--strict", action="store_true", help="fail if a file lacks a required column"
    )
    research.add_argument(
        "--outlier-z",
        type=float,
        help="mask returns beyond this many median absolute deviations",
    )

    sync = subparsers.add_parser(
        "sync",
        help="bring a feature store up to date with the CSV files that have changed",
    )
    sync.add_argument("price_folder", help="the folder of Asset_*.csv files")
    sync.add_argument(
        "output_folder", help="where the store lies; the first sync creates it"
    )
    sync.add_argument(
        "--strict",
        action="store_true",
        help="fail if a changed file lacks a required column",
    )

    backtest = subparsers.add_parser(
        "backtest", help="trade any stored signal on a feature store"
    )
    backtest.add_argument("features", help="the feature store")
    backtest.add_argument(
        "signals", help="Parquet with asset, trade_date and the signal"
    )
    backtest.add_argument("column", help="the name of the signal's column")
    backtest.add_argument(
        "output_folder", help="where the weights, timeline and metrics go"
    )
    backtest.add_argument(
        "--rebalance", choices=["D", "W"], default="D", help="daily or weekly"
    )
    backtest.add_argument(
        "--cost-bps",
        type=float,
        default=10,
        help="the cost of turnover in basis points",
    )

    query = subparsers.add_parser(
        "query", help="run one ready-made query on a folder of Parquet tables"
    )
    query.add_argument(
        "query",
        type=_resolve_query,
        help="a function of panelspark.plans, such as pairs.pair_study",
    )
    query.add_argument("data_folder")
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelspark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "research":
        config_fields = ("strict", "outlier_z", "train_ratio", "val_ratio")
        config = ResearchConfig(**{name: getattr(args, name) for name in config_fields})
        run_research(
            spark, args.price_folder, args.output_folder, config, not args.fresh
        ).show()
    elif args.command == "sync":
        FolderFeatureStore(spark, args.output_folder).sync(
            args.price_folder, args.strict
        )
    elif args.command == "backtest":
        backtest_config = BacktestConfig(
            rebalance_frequency=args.rebalance, cost_bps=args.cost_bps
        )
        input_paths = args.features, args.signals
        backtest_stored_signal(
            spark, *input_paths, args.column, args.output_folder, backtest_config
        ).show()
    elif args.output:
        args.query(spark, args.data_folder).write.parquet(args.output)
    else:
        args.query(spark, args.data_folder).show()


if __name__ == "__main__":
    main()

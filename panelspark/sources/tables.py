"""Read the input tables, each stored as a Parquet file or folder named ``<table>.parquet`` inside a data folder."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.frames import quote_identifier, with_columns
from panelspark.functions.scalars import finite_or_null

SCHEMAS = {
    "price_bars": (
        "seq bigint, asset string, trade_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume double, received_at timestamp"
    ),
    "price_files": "file_path string, file_text string",
    "alpha_signals": "seq bigint, asset string, trade_date date, alpha_signal double, received_at timestamp",
    "portfolio_inputs": "asset string, trade_date date, alpha_signal double, risk_vol double, next_return double",
    "track_records": (
        "strategy_id bigint, trade_date date, portfolio_ret double, benchmark_ret double, turnover double, "
        "received_at timestamp"
    ),
    "pair_watchlist": "request_id bigint, asset_a string, asset_b string, remark string",
    "backtest_configs": (
        "config_id bigint, top_quantile double, gross_leverage double, cost_bps double, "
        "rebalance_frequency string, smoothing_window int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table. If no schema is declared, as for factor tables, it is inferred from the files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with NULL in every double column, as operators expect missing values to be NULL."""
    return with_columns(
        df,
        **{
            name: finite_or_null(quote_identifier(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        },
    )


def read_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and deduplicate a table whose only duplicates are exact copies, replacing non-finite numbers with NULL."""
    return null_non_finite(
        read_table(spark, data_dir, name).drop("received_at")
    ).distinct()

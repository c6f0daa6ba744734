"""Streaming tests for late, duplicate and out-of-order input, and recovery from mid-batch failures."""

import datetime
import functools
import itertools
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pytest import approx

from panelspark.columns import PAIR_COLUMNS
from panelspark.operators import pairs
from panelspark.operators.cleaning import clean_bars
from panelspark.operators.features import build_features
from panelspark.sources.stores import Store
from panelspark.sources.tables import SCHEMAS
from panelspark.streaming.feeds import (
    FeedQualityStream,
    BarDeduplicationStream,
    PriceFileStream,
)
from panelspark.streaming.indicators import AcceptedBarStream, PairPositionStream
from panelspark.streaming.scores import SignalBarJoinStream, SmoothedSignalStream
from tests.support import (
    NAN,
    START_TIMESTAMP,
    assert_same_rows,
    make_bar,
    bars,
    column,
    day,
    frame,
    make_random_walk,
    fail_at_write,
    weekday,
    make_weekday_bars,
)


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def append_to_source(rows, source_dir, table_name="price_bars"):
    frame(rows, SCHEMAS[table_name]).write.mode("append").parquet(source_dir)


def catch_up_after_failure(job, failing_write_number):
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_at_write(
        failing_write_number
    ):
        job.catch_up()
    job.catch_up()


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's commit log entry to simulate a failure between writing and committing the batch."""
    for path in (output_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        path.unlink()


def score(seq, trade_date, value, hours=0):
    return seq, "A", trade_date, value, START_TIMESTAMP + pd.Timedelta(hours=hours)


def test_ingests_price_files_exactly_once_and_reports_invalid_files(
    spark, tmp_path, output
):
    source_dir = tmp_path / "prices"
    source_dir.mkdir()
    job = PriceFileStream(spark, str(source_dir), output)
    (source_dir / "Asset_1.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2024-01-01,1,2,3,4,5\n"
    )
    (source_dir / "Asset_empty.csv").touch()
    job.catch_up()
    (source_dir / "Asset_2.csv").write_text(
        "Close,Date,Open,High,Low,Volume\n9,2024-01-01,1,2,3,5\n"
    )
    (source_dir / "Asset_short.csv").write_text(
        "Date,Open,High,Low,Close\n2024-01-01,1,2,3,4\n"
    )
    catch_up_after_failure(job, 2)
    assert column(job.bars(), "close_price") == [4, 9]
    assert column(job.rejected(), "missing_columns", ("file_path",)) == [
        "Date,Open,High,Low,Close,Volume",
        "Volume",
    ]


def test_reads_large_files_in_splits_regardless_of_file_name(spark, tmp_path, output):
    source_dir = tmp_path / "prices"
    header = "Date,Open,High,Low,Close,Volume\n"
    source_dir.mkdir()
    job = PriceFileStream(spark, str(source_dir), output, max_whole_file_bytes=100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "100")
    try:
        for asset, row_count in (("NYSE:IBM", 30), ("NYSE:X", 1), ("Z", 20)):
            (source_dir / f"Asset_{asset}.csv").write_text(
                header + "".join(f"{day(0)},1,2,3,{n},5\n" for n in range(row_count))
            )
            job.catch_up()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert column(job.bars(), "close_price", ("asset", "row_no")) == [
        *range(30),
        0,
        *range(20),
    ]


def test_deduplication_keeps_lowest_seq_when_it_arrives_last(spark, landing, output):
    job = BarDeduplicationStream(spark, landing, output)
    append_to_source(
        [make_bar(5, "A", day(0), 5.0), make_bar(6, "A", day(1), 6.0)], landing
    )
    job.catch_up()
    append_to_source(
        [
            make_bar(1, "A", day(0), NAN),
            make_bar(7, "A", day(1), 7.0),
            make_bar(8, "A", None, 8.0),
        ],
        landing,
    )
    catch_up_after_failure(job, 2)
    assert (column(job.bars(), "close_price"), column(job.undated(), "seq")) == (
        [None, 6],
        [8],
    )


def test_feed_quality_counts_accumulate_across_batches(spark, landing, output):
    job = FeedQualityStream(spark, landing, output)
    append_to_source(
        [make_bar(1, "A", day(-1), 5.0, 0.0), make_bar(720, "A", day(-1), 5.0, NAN)],
        landing,
    )
    job.catch_up()
    append_to_source(
        [make_bar(2, "A", None, None), make_bar(3, "a", day(-2), 5.0)], landing
    )
    catch_up_after_failure(job, 2)
    assert sorted(job.days().collect()) == [
        (day(0), 3, 2, 1, 1, 1, 1),
        (day(1), 1, 1, 0, 1, 1, 0),
    ]


def test_late_and_corrected_scores_restate_later_rows(spark, tmp_path, landing, output):
    job = SmoothedSignalStream(spark, landing, output, window=2)
    append_to_source(
        [score(10, day(0), 1.0), score(11, day(2), 3.0), score(12, day(3), 5.0)],
        landing,
        "alpha_signals",
    )
    job.catch_up()
    append_to_source(
        [score(13, day(1), 7.0), score(14, day(3), None), score(2, day(0), 99.0)] * 2,
        landing,
        "alpha_signals",
    )
    catch_up_after_failure(job, 1)
    delete_checkpoint_commit(tmp_path / "output", 1)
    job.catch_up()
    assert column(job.signals(), "alpha_signal_smoothed") == [1, 4, 5, 3]


def test_smoothing_includes_previous_score_after_long_gap(spark, landing, output):
    job = SmoothedSignalStream(spark, landing, output, window=2)
    for row in (score(1, day(0), 1.0), score(2, day(900), 3.0)):
        append_to_source([row], landing, "alpha_signals")
        job.catch_up()
    assert column(job.signals(), "alpha_signal_smoothed") == [1, 2]


def test_smoothing_new_asset_does_not_scan_old_partitions(
    spark, landing, output, monkeypatch
):
    job = SmoothedSignalStream(spark, landing, output, window=2)
    scanned_files = []
    original_read = Store.read
    append_to_source([score(1, day(0), 1.0)], landing, "alpha_signals")
    job.catch_up()

    def spy_read(*args, **kwargs):
        scanned_files.extend((df := original_read(*args, **kwargs)).inputFiles())
        return df

    monkeypatch.setattr(Store, "read", spy_read)
    append_to_source(
        [
            (2, "B", day(900), 5.0, START_TIMESTAMP),
            (3, "B", day(901), 7.0, START_TIMESTAMP),
        ],
        landing,
        "alpha_signals",
    )
    catch_up_after_failure(job, 2)
    assert scanned_files and not any("month=202401" in path for path in scanned_files)
    assert column(job.signals(), "alpha_signal_smoothed") == [1, 5, 6]


def test_joins_scores_and_bars_in_either_arrival_order_within_time_bound(
    spark, landing, output
):
    job = SignalBarJoinStream(spark, f"{landing}/scores", f"{landing}/bars", output)
    append_to_source([make_bar(0, "A", day(0), 10.0)], f"{landing}/bars")
    append_to_source([score(1, day(1), 0.5)], f"{landing}/scores", "alpha_signals")
    job.catch_up()
    append_to_source(
        [make_bar(1, "A", day(1), 11.0), make_bar(6000, "A", day(0), 99.0)],
        f"{landing}/bars",
    )
    later_scores = [
        score(1, day(1), 0.5),
        score(2, day(0), NAN, hours=168),
        score(3, day(0), 0.7, hours=169),
    ]
    append_to_source(later_scores, f"{landing}/scores", "alpha_signals")
    catch_up_after_failure(job, 3)
    assert sorted(job.matches().collect()) == [
        (1, "A", day(1), 0.5, 1, 11),
        (2, "A", day(0), None, 0, 10),
    ]


def test_macd_preserves_state_across_batch_replay_and_counts_rejected_bars(
    spark, tmp_path, landing, output
):
    job = AcceptedBarStream(spark, landing, output, macd_spans=(3, 7, 3))
    append_to_source(
        [
            make_bar(1, "A", day(0), 10),
            make_bar(2, "A", day(2), NAN),
            make_bar(3, "A", day(2), 12),
            make_bar(4, "B", None, 1),
        ],
        landing,
    )
    job.catch_up()
    append_to_source(
        [
            make_bar(5, "A", day(1), 99),
            make_bar(6, "A", day(5), 99),
            make_bar(7, "A", day(3), 11),
            make_bar(8, "A", day(3), 9),
        ],
        landing,
    )
    job.catch_up()
    delete_checkpoint_commit(tmp_path / "output", 1)
    job.catch_up()
    assert column(job.bars(), "ema_fast") == [10, 11, 11]
    assert column(job.bars(), "macd_signal") == approx([0, 0.25, 0.3125])
    assert dict(job.refused().collect()) == {"A": 4, "B": 1}


def test_pair_positions_wait_for_lagging_leg(spark, landing, output):
    hedge_prices = make_random_walk(1, 150)
    rows = make_weekday_bars(
        {
            "A": 2 * hedge_prices + np.sin(np.arange(150) / 3) ** 3,
            "B": [*hedge_prices[:70], None, *hedge_prices[71:]],
        }
    )
    expected_df = pairs.pair_signals(
        bars(rows), frame([("A", "B")], "asset_a string, asset_b string")
    )
    bar_stream = AcceptedBarStream(spark, landing, f"{output}/accepted")
    job = PairPositionStream(
        bar_stream,
        expected_df.select(*PAIR_COLUMNS, "hedge_ratio").distinct(),
        f"{output}/pairs",
    )
    first_batch = [row for row in rows if row[2] < weekday({"A": 120, "B": 80}[row[1]])]
    for batch in (first_batch, [row for row in rows if row not in first_batch]):
        append_to_source(batch, landing)
        bar_stream.catch_up()
        job.catch_up()
    assert_same_rows(job.positions(), expected_df.select(job.positions().columns))
    assert set(column(expected_df, "pair_position", PAIR_COLUMNS)) == {-1, 0, 1}


def received(row: tuple, weekday_offset: int) -> tuple:
    return *row[:-1], datetime.datetime.combine(
        weekday(weekday_offset), datetime.time(22), datetime.UTC
    )

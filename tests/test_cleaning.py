import pytest
from pytest import approx

from panelspark.operators import cleaning, profiling
from panelspark.operators.export import close_matrix
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_bar,
    bars,
    column,
    day,
    frame,
    make_weekday_bars,
)


def test_deduplication_keeps_first_bar_even_if_prices_are_missing():
    raw_df = bars(
        [
            make_bar(2, "A", day(0), 99.0),
            make_bar(1, "A", day(0), NAN),
            make_bar(3, "A", day(0), INF),
            make_bar(4, "A", None, 5.0),
        ]
    )
    (row,) = cleaning.deduplicate_bars_with_revisions(raw_df).collect()
    assert (row.seq, row.close_price, row.copy_count, row.revised_count) == (
        1,
        None,
        3,
        1,
    )


def test_weekend_bars_extend_date_range_but_their_values_are_ignored():
    raw_df = bars(
        [
            make_bar(n, "A", day(n), close)
            for n, close in {4: 100.0, 5: 999.0, 8: 104.0, 12: 1.0}.items()
        ]
    )
    panel = cleaning.clean_bars(raw_df)
    assert column(panel, "trade_date") == [
        day(offset) for offset in (4, 7, 8, 9, 10, 11)
    ]
    assert column(panel, "close_price") == [100, 103, 104, 104, 104, 104]


def test_leading_and_trailing_gaps_are_filled_with_nearest_value():
    raw_df = bars(
        [
            make_bar(n, "A", day(n), close)
            for n, close in enumerate([None, 5.0, 7.0, -INF])
        ]
    )
    assert column(cleaning.clean_bars(raw_df), "close_price") == [5, 5, 7, 7]


def test_zero_volume_is_used_in_first_interpolation_then_replaced():
    raw_df = bars(
        [
            make_bar(n, "A", day(n), 10.0, volume)
            for n, volume in enumerate([100.0, None, 0.0, 200.0])
        ]
    )
    assert column(cleaning.clean_bars(raw_df), "volume") == [100, 50, 125, 200]


UNFILLABLE_BARS = [
    make_bar(1, "kept", day(0), 1.0),
    make_bar(2, "Kept", day(0), 1.0, volume=-5.0),
    make_bar(3, "no prices", day(0), None),
    make_bar(4, "weekends", day(5), 1.0),
    make_bar(5, "weekends", day(13), 1.0),
    make_bar(6, "undated", None, 1.0),
]


def test_assets_that_cannot_be_filled_are_dropped():
    assert column(cleaning.clean_bars(bars(UNFILLABLE_BARS)), "asset") == ["kept"]


def test_impact_report_covers_dropped_assets():
    report = {
        row.asset: row
        for row in profiling.cleaning_impact(bars(UNFILLABLE_BARS)).collect()
    }
    assert [asset for asset, row in report.items() if row.is_kept] == ["kept"]
    assert report["weekends"][1:] == (2, 0, 0, 2, 5, 5, 5, False)
    assert report["undated"][1:] == (1, 1, 0, 0, 0, 0, 0, False)


def test_spike_and_reversal_are_masked_only_when_outlier_z_is_set():
    closes = [100, 101, 100, 101, 200, 101, 100, 101]
    raw_df = bars(make_weekday_bars({"A": closes}))
    masked_df = cleaning.clean_bars(raw_df, outlier_z=8)
    assert column(masked_df, "was_masked") == [False] * 4 + [True] * 2 + [False] * 2
    assert column(masked_df, "close_price")[4:6] == approx([100.8, 100.2])
    assert column(cleaning.clean_bars(raw_df), "close_price") == closes


def test_cleaning_is_idempotent():
    raw_df = bars(
        [
            make_bar(1, "A", day(0), 3.0, 0.0),
            make_bar(2, "A", day(9), 7.1),
            make_bar(3, "A", day(13), 2.0),
        ]
    )
    cleaned_df = cleaning.clean_bars(raw_df)
    assert_same_rows(
        cleaning.clean_bars(cleaned_df.selectExpr("*", "0 AS seq")),
        cleaned_df,
        tolerance=0,
    )


def test_missing_column_error_includes_column_name():
    with pytest.raises(ValueError, match="volume"):
        cleaning.clean_bars(bars([]).drop("volume"))


def test_assess_quality_handles_empty_panel():
    assert profiling.assess_quality(bars([])).first() == (0, 0, *[None] * 8, 0)


def test_constant_column_has_null_correlation():
    df = frame(
        [(0.1, float(n), -2.0 * n) for n in range(30)],
        "flat double, up double, down double",
    )
    correlations = {
        row[:2]: row.correlation
        for row in profiling.correlation_matrix(df, df.columns).collect()
    }
    assert correlations["flat", "flat"] is correlations["up", "flat"] is None
    assert (correlations["up", "up"], correlations["down", "up"]) == approx((1, -1))


@pytest.mark.parametrize("block_assets", [2, 100])
def test_close_matrix_leaves_absent_assets_null(block_assets):
    assets = ["A10", "A9", "B", "a", "é"]
    rows = [(asset, day(0), float(index)) for index, asset in enumerate(assets)]
    rows += [("a", day(1), 7.0), ("A10", day(2), 8.0)]
    matrix = close_matrix(
        frame(rows, "asset string, trade_date date, close_price double"), block_assets
    )
    assert column(matrix.assets, "asset", ("position",)) == assets
    assert [row[1:] for row in matrix.rows().orderBy("trade_date").collect()] == [
        (5, [0, 1, 2, 3, 4]),
        (1, [None, None, None, 7, None]),
        (1, [8, None, None, None, None]),
    ]

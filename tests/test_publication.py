"""Test stores read by external consumers and signals written by external producers."""

import shutil

import pandas as pd
import pytest
from pytest import approx

from panelspark.__main__ import main
from panelspark.operators.signals import with_blended_signal
from tests.support import (
    bars,
    column,
    day,
    frame,
    make_random_walk,
    weekday,
    make_weekday_bars,
)

SCORES_SCHEMA = "seq bigint, asset string, trade_date date, alpha_signal double"
PRICES = make_weekday_bars({f"A{n}": make_random_walk(n, 290) for n in range(8)})


def test_blend_weights_signals_equally_and_treats_constant_signal_as_zero():
    rows = [
        (f"A{n}", day(offset), 100.0 * n, -0.1 * n * offset)
        for offset in (0, 1)
        for n in range(3)
    ]
    blended = with_blended_signal(
        frame(rows, "asset string, trade_date date, a double, b double"),
        ["a", "b"],
        "both",
    )
    assert column(blended, "both", ("trade_date", "asset")) == approx(
        [-0.5, 0, 0.5, 0, 0, 0], abs=1e-7
    )

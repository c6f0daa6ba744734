"""Tests for appending immutable rows to a store without rewriting existing data."""

import pytest

from panelspark.sources.stores import Store
from tests.support import Stopped, bars, column, day, frame, fail_at_rename

DATED_SCHEMA = "asset string, trade_date date, value int"


@pytest.mark.parametrize("move", range(1, 6))
def test_interrupted_append_is_atomic(spark, tmp_path, move):
    store = Store(spark, str(tmp_path / "store"), dated_by="trade_date")
    store.append(frame([("A", day(0), 0)], DATED_SCHEMA))
    with pytest.raises(Stopped), fail_at_rename(move):
        store.append(frame([("A", day(1), 1), ("A", day(40), 40)], DATED_SCHEMA))
    # The first rename finishes writing the marker, and the second commits it.
    assert column(store.read(), "value") == ([0] if move <= 2 else [0, 1, 40])


def test_append_to_unpartitioned_store_preserves_existing_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for n in (0, 1):
        store.append(frame([("A", day(n), n)], DATED_SCHEMA))
    assert column(store.read(), "value") == [0, 1]

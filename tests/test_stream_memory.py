import numpy as np
import pyarrow as pa

from panelspark.streaming.indicators import _deduplicate_partition


def test_deduplicates_without_buffering_entire_partition():
    def make_batch(batch_id: int) -> pa.RecordBatch:
        seq = np.arange(10_000) + 10_000 * batch_id
        return pa.record_batch(
            {
                "asset": ["A"] * len(seq),
                "day": seq // 2,
                "seq": seq,
                "close": 1.0 * seq,
                "copies": np.ones_like(seq),
            }
        )

    batch_ids = iter(range(60))
    deduplicated_batches = _deduplicate_partition(map(make_batch, batch_ids))
    first_batch = next(deduplicated_batches)
    assert batch_ids.__length_hint__() > 30
    table = pa.Table.from_batches([first_batch, *deduplicated_batches]).sort_by("seq")
    assert table["close"].to_pylist() == list(range(0, 600_000, 2)) and set(
        table["copies"].to_pylist()
    ) == {2}

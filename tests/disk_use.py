"""What a piece of work leaves on the disks of a single-machine session, and how it plans its writes."""

from pathlib import Path

from pyspark import SparkFiles

from panelspark.sources import stores
from panelspark.sources.scratch import parquet_writer


def list_shuffle_files() -> set[Path]:
    local_folder = Path(SparkFiles.getRootDirectory()).parents[1]
    return set(local_folder.glob("blockmgr-*/*/shuffle_*.data"))


def explain_store_writes(monkeypatch) -> None:
    """Print the plan of every frame that a store writes from now on."""
    monkeypatch.setattr(
        stores, "parquet_writer", lambda rows: rows.explain() or parquet_writer(rows)
    )

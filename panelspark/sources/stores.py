"""Plain Parquet tables that support overwrite, upsert and append, and that any reader can open by path.

A :class:`Store` is rewritten by monthly partition. New files are staged in a sibling folder, committed with a single
marker file, and then swapped in by renaming. A job that fails before the commit leaves the table unchanged. If it fails
after the commit, the next access to the store completes the renames. This requires a file system with atomic renames,
and only one application at a time may use these classes on a folder.

Only files written by the current run are ever deleted. Replaced files from earlier runs are kept in a sibling folder,
which ``superseded()`` lists for a retention job.
"""

import datetime
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from py4j.protocol import Py4JError
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelspark.columns import KEY_COLUMNS
from panelspark.functions.frames import (
    create_empty_df,
    select_columns,
    quote_identifier,
    hint_join_by_row_count,
    with_columns,
)
from panelspark.functions.scalars import date, is_in_dates
from panelspark.sources.filesystem import Folder
from panelspark.sources.scratch import (
    shuffle_cleanup,
    materialize,
    parquet_writer,
    scratch_scope,
)

log = logging.getLogger(__name__)

# The commit marker is named _PENDING while files are being swapped, and _COMMITTED once the table is consistent.
PENDING, COMMITTED = "_PENDING", "_COMMITTED"

_DATA_ENTRY_PATTERN = re.compile(r"month=-?\d+|[^._].*\.parquet")
_DEFAULT_MONTH_PARTITION = 0

# Unlike Snappy, Zstandard compresses doubles somewhat, and its fastest level achieves nearly all of the savings.
_WIDE_TABLE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Maps (folder URI, write ID) to the entries created by this run that are in the folder after that write.
_own_entries: dict[tuple[str, str], set[str]] = {}

# Folder URIs of the models saved by this run.
_own_models: set[str] = set()

type Day = datetime.date | None


class StoreError(RuntimeError):
    """Raised when a table cannot be written, or is read before its first write."""


def _month_partition_value(day: datetime.date) -> int:
    return 100 * day.year + day.month


def _list_data_entries(folder: Folder) -> list[str]:
    return [name for name in folder.names() if _DATA_ENTRY_PATTERN.fullmatch(name)]


def _create_folders(*folders: Folder) -> None:
    try:
        for folder in folders:
            folder.create()
    except (Py4JError, OSError) as error:
        raise StoreError(f"Cannot write the store at {folders[0].uri}.") from error


class Store:
    """A table with one row per ``key``.

    If ``dated_by`` names a date column of the key, the table is partitioned by calendar month, e.g. ``month=202401``.
    An upsert then rewrites only the affected partitions, and date range reads use partition pruning. Otherwise every
    write overwrites the whole table, which suits reports and tables that are always fully recomputed.

    Set ``wide`` for tables with so many columns that a shuffle would use as much disk as the table itself. Each task
    then writes its own rows to one file per month, so the input DataFrame should already have well-sized partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = KEY_COLUMNS,
        *,
        dated_by: str | None = None,
        wide: bool = False,
    ):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = tuple(key)
        self._dated_by = dated_by
        self._wide = wide
        date_expr = quote_identifier(dated_by) if dated_by else date(None)
        self._month = f"coalesce(100 * year({date_expr}) + month({date_expr}), {_DEFAULT_MONTH_PARTITION})"

    def version(self) -> str | None:
        """Return the ID of the latest write, or None if the table has never been written."""
        return self._marker().get("write")

    def exists(self) -> bool:
        return self.version() is not None

    def read(
        self,
        schema_if_missing: str | StructType | None = None,
        *,
        since: Day = None,
        until: Day = None,
    ) -> DataFrame:
        """Read the table, or a date range of a partitioned one. The result is valid until its files are replaced."""
        first, last = (
            _month_partition_value(day)
            for day in (since or datetime.date.min, until or datetime.date.max)
        )
        rows = self._scan(
            lambda month: not (since or until) or first <= month <= last,
            schema_if_missing,
        )
        rows = (
            rows.where(f"{quote_identifier(self._dated_by)} >= {date(since)}")
            if since
            else rows
        )
        return (
            rows.where(f"{quote_identifier(self._dated_by)} <= {date(until)}")
            if until
            else rows
        )

    def read_dates(
        self, dates: Sequence[datetime.date], schema_if_missing: str | None = None
    ) -> DataFrame:
        """Read a partitioned table's rows for the given dates, scanning only the matching monthly partitions."""
        rows = self._scan(
            set(map(_month_partition_value, dates)).__contains__, schema_if_missing
        )
        return rows.where(is_in_dates(quote_identifier(self._dated_by), dates))

    def replace(
        self,
        df: DataFrame,
        implied: Mapping[str, str] | None = None,
        hidden: Sequence[str] = (),
    ) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself.

        ``implied`` maps derived columns to expressions that reproduce them exactly from the remaining columns. They are
        not stored but recomputed by :meth:`read`, so a reader that opens the folder by path does not see them.
        ``hidden`` columns are stored only as inputs to those expressions, and :meth:`read` does not return them.
        """
        self._write(df, lambda month: True, implied, hidden)

    def append(self, rows: DataFrame) -> None:
        """Append rows that match the table's schema and have new keys. A partitioned table rewrites no existing files.

        The rows are not shuffled. Each task writes one file per month in its data, so rows should be ordered by date.
        """
        marker = self._marker()
        if marker and (
            not self._dated_by
            or marker.get("dated_by") != self._dated_by
            or marker.get("implied")
        ):
            self.replace(self.read().unionByName(rows))
        else:
            self._write(rows, lambda month: False, rebalance=False)

    @scratch_scope()
    def upsert(self, rows: DataFrame, deleted: str | None = None) -> None:
        """Insert or update ``rows`` by key. Rows whose ``deleted`` column is true are tombstones that delete a key."""

        def drop_tombstones(changes: DataFrame) -> DataFrame:
            return (
                changes.where(f"NOT {quote_identifier(deleted)}").drop(deleted)
                if deleted
                else changes
            )

        if not self.exists():
            self.replace(drop_tombstones(rows))
            return
        changes = materialize(rows, "store-changes")
        if affected_months := {
            month for (month,) in changes.selectExpr(self._month).distinct().collect()
        }:
            existing, keys, upserts = (
                self._scan(affected_months.__contains__),
                changes,
                drop_tombstones(changes),
            )
            if self._wide:
                # Avoid shuffling existing rows: join on the changed keys and rebalance only the upserts by month.
                keys = hint_join_by_row_count(select_columns(changes, *self._key))
                upserts = (
                    with_columns(upserts, _month=self._month)
                    .hint("rebalance", "_month")
                    .drop("_month")
                )
            join_cond = [
                existing[name].eqNullSafe(keys[name])
                for name in map(quote_identifier, self._key)
            ]
            self._write(
                existing.join(keys, join_cond, "left_anti").unionByName(upserts),
                affected_months.__contains__,
            )

    def superseded(self) -> list[str]:
        """List the sibling folders that hold obsolete files from earlier runs and are safe to delete."""
        self._marker()
        parent, _, prefix = self._workplace("").rpartition("/")
        names = Folder(self._spark, f"{parent}/").names()
        return [
            f"{parent}/{name}"
            for name in names
            if re.fullmatch(f"{re.escape(prefix)}[0-9a-f]{{32}}", name)
        ]

    def _workplace(self, write: str) -> str:
        parent, _, name = self._folder.uri.rpartition("/")
        return f"{parent}/_{name}.{write}"

    def _marker(self) -> dict:
        if self._folder.holds(PENDING):
            self._swap(json.loads(self._folder.read_text(PENDING)))
        return (
            json.loads(self._folder.read_text(COMMITTED))
            if self._folder.holds(COMMITTED)
            else {}
        )

    def _entries(self, month_filter: Callable[[int], bool]) -> list[str]:
        """List the partitions that match ``month_filter``, or all data files of an unpartitioned table."""
        matches = {
            name: re.fullmatch(r"month=(-?\d+)", name)
            for name in _list_data_entries(self._folder)
        }
        return [
            name
            for name, match in matches.items()
            if not match or month_filter(int(match[1]))
        ]

    def _scan(
        self,
        month_filter: Callable[[int], bool],
        schema_if_missing: str | StructType | None = None,
    ) -> DataFrame:
        if not (marker := self._marker()):
            if schema_if_missing is None:
                raise StoreError(f"No store has been written at {self.path}.")
            return create_empty_df(self._spark, schema_if_missing)
        schema = StructType.fromJson(marker["schema"])
        paths = [
            f"{self.path}/{name}"
            for name in self._entries(self._within_layout(marker, month_filter))
        ]
        rows = (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )
        rows = (
            with_columns(rows, **marker["implied"]) if marker.get("implied") else rows
        )
        return rows.drop(*marker["hidden"]) if marker.get("hidden") else rows

    def _within_layout(
        self, marker: dict, month_filter: Callable[[int], bool]
    ) -> Callable[[int], bool]:
        """Return ``month_filter``, or disable pruning if the table was partitioned by a different date column."""
        return (
            month_filter
            if marker.get("dated_by") == self._dated_by
            else lambda month: True
        )

    def _stage(
        self, df: DataFrame, path: str, allow_empty: bool, rebalance: bool
    ) -> list[str]:
        """Stage well-sized files, sorted by key if partitioned. An empty table gets one file to expose its schema."""
        options = _WIDE_TABLE_WRITE_OPTIONS if self._wide else {}
        if not self._dated_by:
            parquet_writer(df).save(path, **options)
        else:
            monthly_df = with_columns(df, month=self._month)
            monthly_df = (
                monthly_df.hint("rebalance", "month")
                if rebalance and not self._wide
                else monthly_df
            )
            sorted_df = monthly_df.sortWithinPartitions(
                "month", *map(quote_identifier, self._key)
            )
            parquet_writer(sorted_df).partitionBy("month").save(path, **options)
            if not allow_empty and not _list_data_entries(Folder(self._spark, path)):
                parquet_writer(create_empty_df(self._spark, df.schema)).save(
                    f"{path}/month={_DEFAULT_MONTH_PARTITION}"
                )
        return _list_data_entries(Folder(self._spark, path))

    def _write(
        self,
        df: DataFrame,
        should_replace: Callable[[int], bool],
        implied: Mapping[str, str] | None = None,
        hidden: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        if self._dated_by and "month" in map(str.lower, df.columns):
            raise StoreError(
                f"The store at {self.path} needs the column name 'month' for its partitions."
            )
        if (implied or hidden) and self._dated_by:
            raise StoreError(
                f"The store at {self.path} is rewritten by month, so no column can be implied or hidden."
            )
        output_df = df.drop(*implied) if implied else df
        if implied and dict(with_columns(output_df, **implied).dtypes) != dict(
            df.dtypes
        ):
            raise StoreError(
                f"The implied columns {[*implied]} do not restore the table for {self.path}."
            )
        prev_marker = self._marker()
        entries = _list_data_entries(self._folder)
        if entries and not prev_marker:
            raise StoreError(
                f"Cannot write the store at {self.path}, as the folder holds other Parquet data."
            )
        write_id = uuid.uuid4().hex
        replaced = self._entries(self._within_layout(prev_marker, should_replace))
        staging_dir = Folder(self._spark, self._workplace(write_id))
        _create_folders(self._folder, staging_dir)
        try:
            with shuffle_cleanup(df.sparkSession):
                staged = self._stage(
                    output_df, f"{staging_dir.uri}/new", replaced != entries, rebalance
                )
            metadata = {
                "schema": df.schema.jsonValue(),
                "dated_by": self._dated_by,
                "implied": dict(implied or {}),
            }
            metadata["hidden"] = [name for name in hidden if name in df.columns]
            outdated = [COMMITTED, *replaced] if prev_marker else []
            marker = {
                "write": write_id,
                "previous": prev_marker.get("write"),
                "outdated": outdated,
                **metadata,
            }
            staging_dir.write_text(PENDING, json.dumps(marker))
        except BaseException:
            staging_dir.remove()
            raise
        retained = _own_entries.get(
            (self._folder.uri, marker["previous"]), set()
        ) - set(replaced)
        _own_entries[self._folder.uri, write_id] = {*retained, *staged, COMMITTED}
        staging_dir.move(PENDING, self._folder)
        self._swap(marker)

    def _swap(self, marker: dict) -> None:
        """Apply a committed write. Each step is idempotent, as all old entries move out before new ones move in."""
        staging_path = self._workplace(marker["write"])
        new_dir, old_dir = (
            Folder(self._spark, f"{staging_path}/{subdir}") for subdir in ("new", "old")
        )
        old_dir.create()
        already_moved = set(old_dir.names())
        for name in marker["outdated"]:
            if name not in already_moved:
                self._folder.move(name, old_dir)
        for name in _list_data_entries(new_dir):
            if not self._folder.holds(name):
                new_dir.move(name, self._folder)
                continue
            source_dir, target_dir = (
                Folder(self._spark, f"{parent.uri}/{name}")
                for parent in (new_dir, self._folder)
            )
            for file in _list_data_entries(source_dir):
                source_dir.move(file, target_dir)
        self._folder.move(PENDING, self._folder, COMMITTED)

        owned_entries = _own_entries.pop((self._folder.uri, marker["previous"]), set())
        if (
            self._folder.uri,
            marker["write"],
        ) in _own_entries and owned_entries.issuperset(marker["outdated"]):
            Folder(self._spark, staging_path).remove()
            return
        for name in owned_entries.intersection(marker["outdated"]):
            Folder(self._spark, f"{old_dir.uri}/{name}").remove()
        log.warning(
            "What an earlier run wrote to %s is kept at %s and can be removed.",
            self.path,
            staging_path,
        )


class BatchTable:
    """An append-only table with one partition per micro-batch, which makes replaying a batch idempotent.

    Spark's dynamic partition overwrite commits each partition atomically. Existing partitions are never rewritten.
    Disable ``rebalance`` to avoid a shuffle when batches already have well-sized partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, rebalance: bool = True
    ):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._rebalance = rebalance

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless its partition already exists. An empty batch writes no files."""
        if not self._folder.holds(f"batch={batch_id}"):
            _create_folders(self._folder)
            batch_df = with_columns(
                select_columns(rows, *StructType.fromDDL(self._schema).names),
                batch=f"{batch_id}L",
            )
            writer = parquet_writer(
                batch_df.hint("rebalance") if self._rebalance else batch_df
            ).partitionBy("batch")
            with shuffle_cleanup(rows.sparkSession):
                writer.option("partitionOverwriteMode", "dynamic").mode(
                    "overwrite"
                ).save(self.path)

    def last_batch(self) -> int | None:
        """Return the highest ID of a non-empty batch, or None if there is none."""
        batch_ids = (
            name.removeprefix("batch=")
            for name in self._folder.names()
            if name.startswith("batch=")
        )
        return max(map(int, batch_ids), default=None)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all rows, or only those of the given batch."""
        path = self.path if batch_id is None else f"{self.path}/batch={batch_id}"
        if not Folder(self._spark, path).exists():
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(path).drop("batch")


class Journal:
    """A small, durable key-value store for a job's progress, with atomic updates."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._own_page: str | None = None

    def _pages(self) -> Iterable[str]:
        return (
            name for name in self._folder.names() if re.fullmatch(r"\d{12}\.json", name)
        )

    def read(self) -> dict:
        latest = max(self._pages(), default=None)
        return json.loads(self._folder.read_text(latest)) if latest else {}

    def record(self, **values) -> None:
        """Set the given JSON-serializable values, leaving other keys unchanged."""
        _create_folders(self._folder)
        file_name = f"{1 + int(max(self._pages(), default='0').removesuffix('.json')):012d}.json"
        self._folder.write_text(file_name, json.dumps(self.read() | values))
        if self._own_page:
            Folder(self._spark, f"{self._folder.uri}/{self._own_page}").remove()
        self._own_page = file_name


class ModelStore:
    """A store of fitted pipelines in which the most recently saved one is the current model."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, path)

    def exists(self) -> bool:
        return self._journal.read().get("current") is not None

    def save(self, pipeline: PipelineModel | None) -> None:
        """Save ``pipeline`` as the current model, or unset it if None. Older models saved by this run are deleted."""
        name = pipeline and f"model-{uuid.uuid4().hex}"
        if pipeline:
            _own_models.add(f"{self._folder.uri}/{name}")
            pipeline.save(f"{self.path}/{name}")
        self._journal.record(current=name)
        for outdated_uri in _own_models.intersection(self.superseded()):
            Folder(self._spark, outdated_uri).remove()
            _own_models.remove(outdated_uri)

    def superseded(self) -> list[str]:
        """List the folders of the models that are no longer current."""
        current = self._journal.read().get("current")
        models = (
            name
            for name in self._folder.names()
            if re.fullmatch("model-[0-9a-f]{32}", name)
        )
        return [f"{self._folder.uri}/{name}" for name in models if name != current]

    def load(self) -> PipelineModel:
        if not (name := self._journal.read().get("current")):
            raise StoreError(f"No model has been saved at {self.path}.")
        return PipelineModel.load(f"{self.path}/{name}")

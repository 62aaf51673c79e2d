"""Partitioned Parquet tables that support idempotent appends and merges.

A table supports one writer at a time. Appends write directly to its partitions. Merges write only
changed rows, as separate change sets; :meth:`ParquetTable.read` merges these on read, and other
Parquet readers see them after :meth:`ParquetTable.compact`. Everything other than the partition
directories has an underscore-prefixed name.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.operators.bars import keep_first_per_key
from candlemill.operators.shuffles import (
    is_large,
    get_large_source_threshold,
    prefilter_by_keys,
    estimate_source_bytes,
    sparse_join,
)
from candlemill.paths import OwnedFolder, SharedPath
from candlemill.runtime import create_local_dataframe, materialize, scratch_scope
from candlemill.sources.changes import CHANGE_SET, IS_DELETION, ChangeSetStore
from candlemill.sources.layout import Layout, partition_path

# Auto-compact at this many pending merges, or when they exceed this multiple of the base size.
MAX_PENDING_MERGES = 32
MAX_PENDING_FACTOR = 3
SMALL_FILE_BYTES = 16 << 20
# Large writes skip the shuffle when the table has at most this many buckets.
MAX_DIRECT_BUCKETS = 32
# A partition above this multiple of the large-source threshold has enough data for several tasks.
LARGE_PARTITION_FACTOR = 16

_LAYOUT_FILE = "_layout.json"
_PENDING_FOLDER = "_pending"
_REPLACES_FILE = "_replaces.json"
_PUBLISHED_FILE = "_PUBLISHED"
_COVERS_FILE = "_covers.json"
_SCHEMA_VERSION_KEY = "schema_version"


class IncompatibleSchemaError(ValueError):
    """Raised when a batch is missing a table column or changes its type."""


class ParquetTable:
    """A table of per-ticker rows, identified by ``keys``. A missing directory reads as empty.

    ``schema``, ``keys`` and ``layout`` apply to new tables. Existing tables use stored metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = schemas.FEATURES,
        keys: Sequence[str] = schemas.BAR_KEY,
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.changes = ChangeSetStore(self.path / "_changes")
        layout_file = self.path / _LAYOUT_FILE
        metadata = (
            json.loads(layout_file.read_text())
            if layout_file.exists()
            else asdict(layout)
        )
        self.keys = metadata.pop("keys", list(keys))
        base_schema = metadata.pop("schema", schema.jsonValue())
        # Tables with no hash function in their metadata were bucketed with xxhash64.
        self.layout = Layout(**{"hashing": "xxhash64"} | metadata)
        revisions = [
            (self.path / name).read_text() for name in self.path.glob("_schemas/*.json")
        ]
        self.versions = list(
            map(StructType.fromJson, [base_schema, *map(json.loads, revisions)])
        )

    @property
    def schema(self) -> StructType:
        return self.versions[-1]

    def read(
        self,
        since: date | None = None,
        until: date | None = None,
        tickers: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the table. Optional date (inclusive) and ticker filters also prune partitions."""
        return self._current(self.layout.choice(since, until, tickers)).select(
            *self.schema.names
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` maps to, which contain all rows that could match it."""
        return self._read_folders(self._folders_of(df)).select(*self.schema.names)

    def read_versioned(self) -> DataFrame:
        """Read all rows, including the ``schema_version`` that each was written with."""
        version = coalesce(_SCHEMA_VERSION_KEY, lit(1)).alias(_SCHEMA_VERSION_KEY)
        return self._current(lit(True)).select(*self.schema.names, version)

    def periods(self) -> list[date]:
        """Return the sorted start dates of the periods that have partitions."""
        values = {
            path.partition("/")[0].removeprefix("period=") for path in self._folders()
        }
        return sorted(
            date.fromisoformat(value) for value in values if value[0].isdigit()
        )

    def latest_date(self) -> date | None:
        """Return the high-water mark, or None for a missing or empty table. Other errors raise."""
        periods = self.periods()
        max_date = F.max(self.layout.time_column).cast("date")
        if periods and (
            high_water_mark := self.read(periods[-1]).agg(max_date).first()[0]
        ):
            return high_water_mark
        if not self.path.exists():
            return None
        high_water_mark, row_count = self.read().agg(max_date, count("*")).first()
        if high_water_mark is None and row_count:
            raise ValueError(
                f"{self.path} has rows, but none with a {self.layout.time_column}"
            )
        return high_water_mark

    def files(self) -> list[str]:
        """List the data files. They are immutable, so their paths identify a table snapshot."""
        return sorted(map(unquote, self.read().inputFiles()))

    def written_since(self, previous_files: Collection[str]) -> DataFrame | None:
        """Return rows written since a :meth:`files` snapshot.

        Return None if any rows may have been removed.
        """
        files = set(self.files())
        if not files.issuperset(previous_files) or self.changes.has_deletions():
            return None
        return self.spark.read.schema(self.schema).parquet(
            *files.difference(previous_files)
        )

    def ticker_marks(self) -> DataFrame:
        """Return each ticker's high-water mark (latest date) as ``mark``.

        The result is cached in the table with a manifest of the files it covers, so each call
        reads only new files. Writes alternate between two directories for fault tolerance.
        """
        files = self.files()
        max_mark = F.max("mark").alias("mark")
        mark_cols = ["ticker", col(self.layout.time_column).cast("date").alias("mark")]
        if not files:
            return create_local_dataframe(self.spark, [], schemas.MARKS)
        reader = self.spark.read.schema(schemas.MARKS)
        manifests = (
            self.path / name for name in self.path.glob(f"_marks/*/{_COVERS_FILE}")
        )
        version, covered_files = max(
            (json.loads(m.read_text()) for m in manifests), default=(0, [])
        )
        cache_dir = self.path / f"_marks/{version % 2}"
        if covered_files != files:
            new_df = self.written_since(covered_files) if version else None
            df = (self.read() if new_df is None else new_df).select(*mark_cols)
            if new_df is not None:
                df = df.union(reader.parquet(str(cache_dir)))
            cache_dir = self.path / f"_marks/{(version + 1) % 2}"
            self._prepare_to_write()
            df.groupBy("ticker").agg(max_mark).write.parquet(
                str(cache_dir), mode="overwrite"
            )
            (cache_dir / _COVERS_FILE).write_once(json.dumps([version + 1, files]))
        return reader.parquet(str(cache_dir))

    def extend(self, columns: StructType) -> int:
        """Evolve the schema to include any new ``columns`` and return the latest schema version.

        Existing rows are not rewritten and read as null in the new columns.
        """
        self._require_columns(columns)
        if new_cols := {
            c.name: c.dataType for c in columns if c.name not in self.schema.names
        }:
            self._prepare_to_write()
            self.versions.append(schemas.schema(self.schema, **new_cols))
            (self.path / f"_schemas/{len(self.versions):04d}.json").write_once(
                self.schema.json()
            )
        return len(self.versions)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table. Existing rows are retained until ``df`` is fully computed."""
        self._prepare_to_write()
        old_files = set(self._scan().inputFiles())
        self._swap_in(self._writer(self._stamped(df)))
        self.changes.mark_applied()
        if old_files:
            depth = len(self.layout.schema)
            stale_files = old_files.intersection(self._scan().inputFiles())
            self._empty(
                {"/".join(file.split("/")[-1 - depth : -1]) for file in stale_files}
            )

    def overwrite_folders(self, df: DataFrame) -> None:
        """Overwrite the partitions that ``df`` maps to. Must be retried on failure."""
        self._prepare_to_write()
        self._apply_changes()
        self._swap_in(self._writer(self._stamped(df)))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys, creating the table if needed."""
        if self.changes.has_deletions():
            # A pending deletion of the same key would mask a row appended to the base partitions.
            self.upsert(df)
            return
        self._prepare_to_write()
        self._writer(self._stamped(df)).parquet(str(self.path), mode="append")

    @scratch_scope()
    def append_new(self, df: DataFrame) -> int:
        """Append rows whose keys are not yet in the table and return the number inserted."""
        self.recover()
        existing_keys = prefilter_by_keys(self.read_around(df), df, self.keys).select(
            *self.keys
        )
        new_df = materialize(df.join(existing_keys, self.keys, "left_anti"))
        if insert_count := new_df.count():
            self.append(new_df)
        return insert_count

    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert ``df``, replacing existing rows with the same keys."""
        self._prepare_to_write()
        self._commit(self._stamped(df).withColumn(IS_DELETION, lit(False)))

    def replace(
        self, scope: DataFrame, df: DataFrame, skip_unchanged: bool = False
    ) -> None:
        """Replace the existing rows that match ``scope`` on all of its columns with ``df``.

        ``scope`` must have a ``ticker`` column and cover all of ``df``; it is evaluated twice. Only
        key columns are read from the table unless ``skip_unchanged`` is set.
        """
        self._prepare_to_write()
        row_struct = struct(*self.schema.names)
        candidates_df = prefilter_by_keys(self.read_around(scope), scope, scope.columns)
        # Spark would push a semi join below the prefilter and shuffle every stored key.
        in_scope_df = candidates_df.join(scope.distinct(), scope.columns)
        old_df = in_scope_df.select(*self.keys, row_struct.alias("_old"))
        new_df = self._stamped(df).withColumn(IS_DELETION, lit(False))
        joined_df = new_df.join(old_df, self.keys, "full").fillna(True, IS_DELETION)
        if skip_unchanged:
            joined_df = joined_df.filter(
                col(IS_DELETION) | ~row_struct.eqNullSafe(col("_old"))
            )
        self._commit(joined_df.drop("_old"), regroup=self._has_many_folders())

    def compact(self) -> list[str]:
        """Rewrite partitions that have pending merges or many small files, and return their paths.

        The table's contents are unchanged. The compacted data is fully staged first, so if the
        overwrite is interrupted, :meth:`recover` completes it from the staged copy.
        """
        if not self.path.exists():
            return []
        self._prepare_to_write()

        def is_fragmented(partition: SharedPath) -> bool:
            return (
                len(partition.glob("*.parquet"))
                > partition.size() // SMALL_FILE_BYTES + 1
            )

        partitions = self.path.glob(self.layout.pattern)
        return self._apply_changes(
            name for name in partitions if is_fragmented(self.path / name)
        )

    def recover(self) -> None:
        """Complete any compaction that was interrupted while publishing to the table."""
        for staging_dir in self._unpublished():
            self._publish(staging_dir)

    def _commit(self, changes_df: DataFrame, regroup: bool | None = None) -> None:
        self.changes.commit(self._writer(changes_df, IS_DELETION, regroup=regroup))
        if self._is_compaction_due():
            self._apply_changes()

    def _is_compaction_due(self) -> bool:
        change_set_sizes = self.changes.sizes()
        if len(change_set_sizes) >= MAX_PENDING_MERGES:
            return True
        if sum(change_set_sizes) <= MAX_PENDING_FACTOR * max(
            change_set_sizes, default=0
        ):
            return False
        base_size = sum((self.path / name).size() for name in self.path.glob("[!_.]*"))
        return sum(change_set_sizes) > MAX_PENDING_FACTOR * base_size

    def _apply_changes(self, extra_partitions: Iterable[str] = ()) -> list[str]:
        partitions = sorted(
            self.changes.folders(self.layout.pattern).union(extra_partitions)
        )
        existing_partitions = (
            set(self.path.glob(self.layout.pattern)) if partitions else set()
        )
        small_partitions = []
        for name in partitions:
            size = (self.path / name).size() if name in existing_partitions else 0
            if size <= LARGE_PARTITION_FACTOR * get_large_source_threshold(self.spark):
                small_partitions.append(name)
                continue
            # Rewrite large partitions one at a time to avoid a shuffle and limit extra disk usage.
            df = self._read_folders([name]).coalesce(size // (2 * SMALL_FILE_BYTES) + 1)
            self._rewrite([name], self._writer(df, regroup=False))
        if small_partitions:
            self._rewrite(
                small_partitions,
                self._writer(self._read_folders(small_partitions), regroup=True),
            )
        if partitions:
            self.changes.mark_applied()
        return partitions

    def _rewrite(self, partitions: list[str], writer: DataFrameWriter) -> None:
        staging_dir = OwnedFolder(self.path / _PENDING_FOLDER, "compaction")
        writer.parquet(str(staging_dir), mode="append")
        (staging_dir / _REPLACES_FILE).write_once(json.dumps(partitions))
        self._publish(staging_dir)
        staging_dir.remove(first=_REPLACES_FILE)

    def _unpublished(self) -> list[SharedPath]:
        root = self.path / _PENDING_FOLDER
        staging_dirs = (
            root / match.split("/")[0] for match in root.glob(f"*/{_REPLACES_FILE}")
        )
        return [path for path in staging_dirs if not (path / _PUBLISHED_FILE).exists()]

    def _publish(self, staging_dir: SharedPath) -> None:
        self._swap_in(self._writer(self._load(staging_dir), regroup=False))
        replaced_partitions = json.loads((staging_dir / _REPLACES_FILE).read_text())
        self._empty(
            set(replaced_partitions) - set(staging_dir.glob(self.layout.pattern))
        )
        (staging_dir / _PUBLISHED_FILE).write_once()

    def _swap_in(self, writer: DataFrameWriter) -> None:
        """Overwrite only the partitions the writer has rows for (dynamic partition overwrite)."""
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            str(self.path), mode="overwrite"
        )

    def _empty(self, partitions: Iterable[str]) -> None:
        """Truncate the given partitions, ignoring any that do not exist in this table."""
        for partition in set(partitions).intersection(
            self.path.glob(self.layout.pattern)
        ):
            empty_df = create_local_dataframe(self.spark, [], self.schema)
            empty_df.write.parquet(str(self.path / partition), mode="overwrite")

    def _require_columns(self, columns: StructType) -> None:
        dtypes = {column.name: column.dataType.simpleString() for column in columns}
        invalid_cols = [
            c.name
            for c in self.schema
            if dtypes.get(c.name) != c.dataType.simpleString()
        ]
        if invalid_cols:
            raise IncompatibleSchemaError(
                f"the batch drops or retypes {', '.join(invalid_cols)}"
            )

    def _stamped(self, df: DataFrame) -> DataFrame:
        self._require_columns(df.schema)
        return df.select(
            *self.schema.names, lit(len(self.versions)).alias(_SCHEMA_VERSION_KEY)
        )

    def _has_many_folders(self) -> bool:
        return self.layout.buckets > 1 or self.layout.period == "month"

    def _writer(
        self, df: DataFrame, *outer_cols: str, regroup: bool | None = None
    ) -> DataFrameWriter:
        """Build a partitioned writer, rebalancing first if the table has many partitions.

        Rebalancing prevents every task from writing a file to every partition. For large writes,
        the shuffle costs more than the extra files unless the partition count is very high.
        """
        layout_cols = self.layout.columns(self.schema.names)
        output_df = df.withColumns(layout_cols)
        partition_cols = [*outer_cols, *layout_cols]
        if len(self.versions) == 1:
            output_df = output_df.drop(_SCHEMA_VERSION_KEY)
        if regroup is None:
            is_coarse = self.layout.period not in ("day", "hour")
            can_skip_shuffle = is_coarse and self.layout.buckets <= MAX_DIRECT_BUCKETS
            regroup = self._has_many_folders() and not (
                can_skip_shuffle and is_large(df)
            )
        if regroup:
            output_df = output_df.hint("rebalance", *layout_cols)
        writer = output_df.sortWithinPartitions(
            *partition_cols, *self.keys
        ).write.partitionBy(*partition_cols)
        return writer.options(**schemas.FEATURE_PARQUET_OPTIONS)

    def _prepare_to_write(self) -> None:
        layout_file = self.path / _LAYOUT_FILE
        if not layout_file.exists() and self.path.glob("[!_.]*"):
            raise FileExistsError(
                f"{self.path} holds files that are not part of such a table"
            )
        metadata = {"keys": self.keys, "schema": self.versions[0].jsonValue()}
        layout_file.write_once(json.dumps(asdict(self.layout) | metadata))
        self.recover()

    def _stored_schema(self) -> StructType:
        version_schema = schemas.schema(**{_SCHEMA_VERSION_KEY: schemas.INT})
        return schemas.schema(self.schema, version_schema, self.layout.schema)

    def _load(self, root: SharedPath) -> DataFrame:
        if not root.exists():
            return create_local_dataframe(self.spark, [], self._stored_schema())
        return self.spark.read.schema(self._stored_schema()).parquet(str(root))

    def _scan(self) -> DataFrame:
        if self._unpublished():
            raise RuntimeError(
                f"a compaction of {self.path} is unfinished; call recover() first"
            )
        return self._load(self.path)

    def _current(self, predicate: Column) -> DataFrame:
        """Read matching rows with pending merges applied. ``predicate`` may depend only on keys."""
        df = self._scan().filter(predicate)
        pending_sets = self.changes.pending()
        if not pending_sets:
            return df
        changes_df = self.changes.read(self._stored_schema()).filter(predicate)
        latest_df = (
            self._latest(changes_df, pending_sets[0])
            if pending_sets[1:]
            else changes_df
        )
        if estimate_source_bytes(df):
            df = sparse_join(df, changes_df, self.keys, "left_anti").select(*df.columns)
        return latest_df.filter(~col(IS_DELETION)).select(*df.columns).unionByName(df)

    def _latest(self, changes_df: DataFrame, oldest_set: str) -> DataFrame:
        """Return the latest change per key.

        For large inputs, avoid shuffling most of the oldest change set, often a full backfill.
        """
        newest_first = [desc(CHANGE_SET)]
        if not is_large(changes_df):
            return keep_first_per_key(changes_df, newest_first, self.keys)
        is_oldest = col(CHANGE_SET) == oldest_set.partition("=")[2]
        newer_df = changes_df.filter(~is_oldest)
        unmatched_df = sparse_join(
            changes_df.filter(is_oldest), newer_df, self.keys, "left_anti"
        )
        return keep_first_per_key(newer_df, newest_first, self.keys).unionByName(
            unmatched_df
        )

    def _folders(self) -> list[str]:
        pattern = self.layout.pattern
        return sorted(self.changes.folders(pattern).union(self.path.glob(pattern)))

    def _folders_of(self, df: DataFrame) -> list[str]:
        """List existing partitions that ``df`` maps to, in all periods if it has no time column."""
        partitions = self._folders()
        partition_cols = self.layout.columns(df.columns)
        if not partitions or (
            self.layout.buckets == 1 and "period" not in partition_cols
        ):
            return partitions
        values_df = df.withColumns(partition_cols).select(*partition_cols).distinct()
        paths = {
            path
            for (path,) in values_df.select(
                partition_path(list(partition_cols))
            ).collect()
        }
        return [path for path in partitions if {path, path.rpartition("/")[2]} & paths]

    def _read_folders(self, partitions: list[str]) -> DataFrame:
        return self._current(partition_path(self.layout.schema.names).isin(partitions))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a report or model as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

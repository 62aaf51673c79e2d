"""Spark session helpers and scratch storage for intermediates that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.paths import OwnedFolder, SharedPath

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature plan alone nearly fills the default cache of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Bars compress well and window functions are CPU-heavy, so use all cores for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_materialized: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def create_session_builder() -> SparkSession.Builder:
    """Create a session builder with the recommended settings. The library works without them."""
    return SparkSession.builder.appName("candlemill").config(map=SESSION_SETTINGS)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It is removed when the enclosing :func:`scratch_scope` ends, or else with the application.
    """
    return str(_create_owned_scratch_folder(spark, label))


def _create_owned_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    folder = OwnedFolder(
        SharedPath(spark, _get_scratch_root(spark)), f"candlemill-{label}"
    )
    folder.remove_on_exit()
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block or decorated function on exit."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    df: DataFrame, superseding: Iterable[DataFrame] = (), **parquet_options: str
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Like ``checkpoint()``, this truncates lineage and survives executor loss. It also enables column
    pruning and gives the planner accurate size statistics, so small results are broadcast
    automatically. The earlier results in ``superseding`` are released once the write completes.
    """
    folder = _create_owned_scratch_folder(df.sparkSession, "rows")
    df.write.mode("append").options(**parquet_options).parquet(str(folder))
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(str(folder))
    _materialized[materialized_df] = folder
    release_materialized(*superseding)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Remove the scratch tables of DataFrames returned by :func:`materialize`; ignore others."""
    for df in dfs:
        if (folder := _materialized.pop(df, None)) is not None:
            folder.remove()


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and remove its intermediate scratch folders."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        try:
            df = compute()
        finally:
            _scoped_folders.reset(token)
        return materialize(df)
    finally:
        for folder in folders:
            folder.remove()


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a run report, via Arrow so reads need no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

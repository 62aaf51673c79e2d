from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from candlemill import runtime
from candlemill.operators.components import find_connected_components
from candlemill.operators.features import build_features
from candlemill.schemas import BARS, FEATURES
from candlemill.sources import table as tables
from candlemill.sources.layout import Layout
from candlemill.sources.staging import StagingArea
from candlemill.sources.table import IncompatibleSchemaError, ParquetTable
from tests.awkward_market import EDGE_CASE_TICKERS
from tests.builders import (
    make_bars_df,
    day,
    make_delivery,
    make_feed_df,
    random_walk,
    make_tickers_df,
    collect_sorted_tuples,
)
from tests.traffic import row_traffic

OLD, NEW = date(2023, 6, 1), date(2024, 6, 1)
LAYOUTS = [Layout(), Layout("month", buckets=4), Layout(None, buckets=4)]


def rows_of(spark, *bars):
    return make_feed_df(spark, [make_delivery(*bar) for bar in bars])


def read_closes(table):
    return collect_sorted_tuples(table.read(), "ticker", "date", "close")


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture(params=LAYOUTS, ids=["year", "month-buckets", "buckets"])
def table(spark, tmp_path, request):
    seeded_table = ParquetTable(spark, str(tmp_path), BARS, layout=request.param)
    seeded_table.append(rows_of(spark, ("A", OLD, 1), ("A", NEW, 2), ("B", NEW, 3)))
    return seeded_table


def test_missing_or_empty_table_has_no_watermark(spark, tmp_path):
    for path in (tmp_path, tmp_path / "missing"):
        table = ParquetTable(spark, str(path))
        assert table.latest_date() is None
        assert table.read().columns == FEATURES.names


def test_corrupt_table_is_not_treated_as_empty(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        ParquetTable(spark, str(tmp_path)).latest_date()


def test_unrelated_dataset_is_not_treated_as_empty_or_overwritten(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "other"))
    misconfigured_table = ParquetTable(spark, str(tmp_path / "other"), BARS)
    with pytest.raises(ValueError, match="none with a date"):
        misconfigured_table.latest_date()
    for write in (
        misconfigured_table.append,
        misconfigured_table.overwrite,
        misconfigured_table.upsert,
    ):
        with pytest.raises(FileExistsError):
            write(rows_of(spark, ("A", NEW, 1)))


def test_append_new_skips_existing_keys(spark, table):
    batch_df = rows_of(spark, ("A", NEW, 9), ("C", OLD, 4))
    assert [table.append_new(batch_df), table.append_new(batch_df)] == [1, 0]
    assert read_closes(table) == [
        ("A", OLD, 1),
        ("A", NEW, 2),
        ("B", NEW, 3),
        ("C", OLD, 4),
    ]
    assert table.latest_date() == NEW


def test_upsert_uses_original_partition_layout(spark, table, tmp_path):
    reopened_table = ParquetTable(
        spark, str(tmp_path), BARS, layout=Layout("day", buckets=7)
    )
    reopened_table.upsert(rows_of(spark, ("A", NEW, 9), ("C", OLD, 4)))
    assert read_closes(table) == [
        ("A", OLD, 1),
        ("A", NEW, 9),
        ("B", NEW, 3),
        ("C", OLD, 4),
    ]
    table.compact()
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "ticker", "date", "close"
    ) == read_closes(table)


def test_replace_can_leave_partition_empty(spark, table):
    table.replace(make_tickers_df(spark, "A", "B"), rows_of(spark, ("B", OLD, 7)))
    for _ in range(2):
        assert read_closes(table) == [("B", OLD, 7)]
        assert table.latest_date() == OLD
        table.compact()


def test_merges_apply_in_order_and_deleted_key_can_be_reinserted(spark, table):
    table.upsert(rows_of(spark, ("A", NEW, 5), ("B", NEW, 5)))
    table.replace(make_tickers_df(spark, "A"), rows_of(spark, ("A", NEW, 6)))
    table.append(rows_of(spark, ("A", OLD, 7)))
    assert read_closes(table) == [("A", OLD, 7), ("A", NEW, 6), ("B", NEW, 5)]
    assert collect_sorted_tuples(table.read(since=NEW, tickers=["A"]), "close") == [
        (6,)
    ]
    assert collect_sorted_tuples(table.read(until=OLD), "close") == [(7,)]


def test_failed_merge_leaves_table_unchanged(table):
    rows_before = read_closes(table)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.upsert(table.read().withColumn("close", 1 / (col("close") - 3)))
    assert read_closes(table) == rows_before


def test_compaction_leaves_one_file_per_partition_and_is_idempotent(
    spark, table, tmp_path
):
    table.append(rows_of(spark, ("A", day(400), 4)))
    table.append(rows_of(spark, ("A", day(401), 5)))
    table.upsert(rows_of(spark, ("B", NEW, 9)))
    rows_before = read_closes(table)
    assert table.compact() and not table.compact()
    assert read_closes(table) == rows_before
    assert len(list_data_files(tmp_path)) == len(
        {path.parent for path in list_data_files(tmp_path)}
    )


def test_compaction_uses_persisted_schema_and_keys(spark, tmp_path):
    deliveries_df = rows_of(spark, ("A", NEW, 1), ("A", NEW, 2))
    archive = ParquetTable(spark, str(tmp_path), deliveries_df.schema, ["bar_id"])
    archive.append(deliveries_df.filter("close = 1"))
    archive.upsert(deliveries_df.filter("close = 2"))
    assert ParquetTable(spark, str(tmp_path)).compact()
    assert collect_sorted_tuples(archive.read()) == collect_sorted_tuples(deliveries_df)


def test_pending_merge_count_is_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_MERGES", 3)
    for close in range(4):
        table = ParquetTable(spark, str(tmp_path), BARS)
        table.upsert(rows_of(spark, ("A", NEW, close)))
    assert (len(table.changes.pending()), len(table.changes.obsolete())) == (1, 2)
    assert read_closes(table) == [("A", NEW, 3)]


def test_repeated_full_table_merges_trigger_early_compaction(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), BARS)
    pending_counts = []
    for close in range(5):
        table.upsert(rows_of(spark, ("A", NEW, close)))
        pending_counts.append(len(table.changes.pending()))
    assert (pending_counts, read_closes(table)) == ([1, 2, 3, 0, 1], [("A", NEW, 4)])


def test_ticker_watermarks_reflect_every_write_and_scan_only_new_files(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "100% of it"), BARS)
    assert table.ticker_marks().isEmpty()
    table.append(make_bars_df(spark, A=[1] * 500, B=[1] * 400))
    assert collect_sorted_tuples(table.ticker_marks()) == [
        ("A", day(500)),
        ("B", day(400)),
    ]
    table.upsert(rows_of(spark, ("B", day(401), 1)))
    with row_traffic(spark) as io_metrics:
        assert collect_sorted_tuples(table.ticker_marks()) == [
            ("A", day(500)),
            ("B", day(401)),
        ]
    assert 0 < io_metrics.read < 10
    table.replace(make_tickers_df(spark, "A"), rows_of(spark, ("A", day(7), 1)))
    assert collect_sorted_tuples(table.ticker_marks()) == [
        ("A", day(7)),
        ("B", day(401)),
    ]
    table.overwrite(rows_of(spark, ("C", OLD, 1)))
    assert collect_sorted_tuples(table.ticker_marks()) == [("C", OLD)]


def test_overwrite_replaces_all_rows_and_preserves_non_data_files(
    spark, table, tmp_path
):
    (tmp_path / "_notes.txt").write_text("kept")
    table.overwrite(rows_of(spark, ("C", NEW, 4)))
    assert read_closes(table) == [("C", NEW, 4)]
    assert (tmp_path / "_notes.txt").exists()


def test_failed_overwrite_preserves_existing_rows(table):
    rows_before = read_closes(table)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.overwrite(table.read().withColumn("close", 1 / (col("close") - 3)))
    assert read_closes(table) == rows_before


def test_merge_rewrites_only_affected_partition(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), BARS, layout=Layout(buckets=4))
    table.append(
        rows_of(
            spark,
            *[(ticker, bar_date, 1) for ticker in "ABCDEFGH" for bar_date in (OLD, NEW)]
        )
    )
    files_before = list_data_files(tmp_path)
    table.upsert(rows_of(spark, ("A", NEW, 2)))
    assert len({path.parent for path in files_before}) > 4
    for _ in range(2):
        assert (
            len({path.parent for path in files_before ^ list_data_files(tmp_path)}) == 1
        )
        table.compact()


def test_recover_completes_merge_interrupted_during_partition_swap(
    spark, table, monkeypatch
):
    updates_df = rows_of(spark, ("A", NEW, 9))

    def clear_partitions_and_fail(_writer):
        table._empty(table._folders_of(updates_df))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_swap_in", clear_partitions_and_fail)
        table.upsert(updates_df)
        table.compact()
    with pytest.raises(RuntimeError, match="unfinished"):
        table.read()
    table.recover()
    assert read_closes(table) == [("A", OLD, 1), ("A", NEW, 9), ("B", NEW, 3)]


def test_csv_batch_round_trips_unchanged(spark, tmp_path):
    features_df = build_features(
        make_bars_df(spark, **dict.fromkeys(EDGE_CASE_TICKERS, random_walk(30)))
    )
    staging = StagingArea(spark, str(tmp_path))
    assert collect_sorted_tuples(
        staging.read(staging.write(features_df, NEW))
    ) == collect_sorted_tuples(features_df)


def test_staging_writes_plain_csv_and_overwrites_same_day_batch(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path))
    assert staging.find(NEW) is None
    for close in (1, 5):
        staging.write(build_features(make_bars_df(spark, **{"007": [close]})), NEW)
    assert staging.find(NEW) == str(tmp_path / "stocks_2024-06-01_etl.csv")
    (part_file,) = Path(staging.find(NEW)).glob("*.csv")
    assert part_file.read_text().splitlines() == [
        ",".join(FEATURES.names),
        "007,2024-01-01,5.0,6.0,4.0,5.0,1000,,,,,,0.0,0.0,,,,false,false,false,false",
    ]


def test_new_column_creates_schema_version_without_rewriting_rows(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), BARS)
    bars_df = make_bars_df(spark, A=[1])
    table.append(bars_df)
    files_before = list_data_files(tmp_path)
    extended_df = bars_df.withColumns({"date": lit(day(2)), "extra": lit(7.0)})
    reordered_df = extended_df.select(*reversed(extended_df.columns))
    assert [
        table.extend(batch_df.schema)
        for batch_df in (bars_df, extended_df, reordered_df)
    ] == [1, 2, 2]
    assert [table.append_new(reordered_df), table.append_new(extended_df)] == [1, 0]
    assert files_before < list_data_files(tmp_path)

    reopened_table = ParquetTable(spark, str(tmp_path), BARS)
    assert [version.names for version in reopened_table.versions] == [
        bars_df.columns,
        extended_df.columns,
    ]
    for _ in range(2):
        assert collect_sorted_tuples(
            reopened_table.read_versioned(), "schema_version", "extra"
        ) == [(1, None), (2, 7)]
        reopened_table.compact()


def test_rejects_batch_with_missing_column_or_changed_type(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), BARS)
    bars_df = make_bars_df(spark, A=[1])
    table.append(bars_df)
    for batch_df in (bars_df.drop("volume"), bars_df.withColumn("volume", lit(1.0))):
        with pytest.raises(IncompatibleSchemaError, match="volume"):
            table.append(batch_df)
        with pytest.raises(IncompatibleSchemaError, match="volume"):
            table.extend(batch_df.schema)
    assert table.read().count() == 1


def test_iterative_job_retains_only_final_scratch_table(spark):
    scratch_root = Path(
        runtime.create_scratch_folder(spark, "test").removeprefix("file:")
    ).parent
    dirs_before = set(scratch_root.iterdir())
    components_df = find_connected_components(
        spark.range(9).selectExpr("id", "id + 1 AS next"), "id", "next"
    )
    assert len(set(scratch_root.iterdir()) - dirs_before) == 1
    union_df = runtime.materialize_result(
        lambda: runtime.materialize(components_df.union(components_df))
    )
    runtime.release_materialized(components_df)
    assert (len(set(scratch_root.iterdir()) - dirs_before), union_df.count()) == (1, 18)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    unscoped_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope():
        scoped_dir = Path(runtime.create_scratch_folder(spark, "test"))
        assert scoped_dir.parent.name == Path(checkpoint_dir).name
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_rejects_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda _name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_folder(spark, "test")

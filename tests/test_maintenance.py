import pytest
from candlemill.jobs.bar_store import QUARANTINE_SCHEMA, upsert_deliveries, split_feed
from candlemill.jobs.daily import run_daily_load
from candlemill.operators.bars import get_current_bars
from candlemill.schemas import DAILY_BARS
from candlemill.sources.layout import Layout
from candlemill.sources.table import ParquetTable
from tests.builders import (
    column,
    day,
    make_deliveries,
    make_delivery,
    evening_timestamp,
    make_feed_df,
)

LATER_TIMESTAMP = evening_timestamp(day(99))


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path), layout=Layout("month", buckets=2))


def test_every_delivery_is_clean_quarantined_or_superseded(spark, tmp_path):
    rows = [
        make_delivery("A", day(1), 1),
        make_delivery("A", day(1), 2, volume=None),
        make_delivery("A", day(2), 3),
        make_delivery("A", day(2), -4),
        make_delivery("A", day(3), 5, date=None, low=None),
    ]
    clean_table = ParquetTable(spark, str(tmp_path / "clean"), DAILY_BARS)
    quarantine_table = ParquetTable(
        spark, str(tmp_path / "quarantine"), QUARANTINE_SCHEMA
    )
    labelled_df = split_feed(make_feed_df(spark, rows), clean_table, quarantine_table)

    outcomes = ["clean", "incomplete", "superseded", "invalid_close", "null_date"]
    assert column(labelled_df, "outcome", ["bar_id"]) == outcomes
    assert [row.asDict() for row in clean_table.read().collect()] == rows[:1]
    quarantined_rows = [
        row.asDict() for row in quarantine_table.read().orderBy("bar_id").collect()
    ]
    assert quarantined_rows == [{**rows[n], "reason": outcomes[n]} for n in (1, 3, 4)]


def test_upsert_keeps_latest_delivery_and_is_idempotent(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path), DAILY_BARS)
    stale_rows = make_deliveries("A", [7], first=3)
    upsert_deliveries(target, make_feed_df(spark, make_deliveries("A", [1, 2, 3])))
    incoming_df = make_feed_df(
        spark,
        make_deliveries("A", [1, 9]) + stale_rows + make_deliveries("A", [4], first=4),
    )

    changes = upsert_deliveries(target, incoming_df)
    assert column(changes, "change") == ["unchanged", "updated", "inserted"]
    assert upsert_deliveries(target, incoming_df).isEmpty()
    assert column(target.read(), "close") == [1, 9, 3, 4]

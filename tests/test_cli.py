import json

import pytest

from candlemill.cli import main
from candlemill.plans.catalog import QUERIES
from candlemill.runtime import create_local_dataframe
from candlemill.schemas import CORPORATE_ACTIONS, UNADJUSTED_BARS
from candlemill.sources.database import DatabaseTable, create_in_memory_database
from candlemill.sources.table import ParquetTable
from tests.builders import (
    column,
    day,
    make_deliveries,
    evening_timestamp,
    make_feed_df,
    make_df,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns (exit code, stdout)."""

    def run_command(command: str) -> tuple[int, str]:
        exit_code = main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return exit_code, capsys.readouterr().out

    return run_command


@pytest.fixture
def land(spark, tmp_path):
    return lambda rows: make_feed_df(spark, rows).write.parquet(
        str(tmp_path / "feed"), mode="append"
    )


@pytest.fixture
def stored_closes(spark, tmp_path):
    return lambda: column(
        ParquetTable(spark, str(tmp_path / "features")).read(), "close"
    )


def write_price_csv(directory, ticker, *closes):
    lines = [f"{day(n)},1,1,1,{close},10" for n, close in enumerate(closes, 1)]
    directory.mkdir(parents=True, exist_ok=True)
    (directory / f"{ticker}.csv").write_text(
        "\n".join(["Date,Open,High,Low,Close,Volume", *lines])
    )


def test_daily_loads_default_tickers_from_csv_into_database(spark, tmp_path, run):
    write_price_csv(tmp_path / "in", "MSFT", 5, 6, 0)
    write_price_csv(tmp_path / "in", "OTHER", 7)
    url = create_in_memory_database(spark)
    command = f"daily --feed @in --feed-format csv --target {url} --staging @staging --run-day"

    exit_code, output = run(f"{command} {day(2)}")
    assert (exit_code, json.loads(output)["rows_loaded"]) == (0, 2)
    exit_code, output = run(f"{command} {day(3)}")
    assert (exit_code, json.loads(output)["failure"]) == (1, "invalid_close")
    assert column(DatabaseTable(spark, url).read(), "close") == [5, 6]


def test_stage_validate_and_load_run_separately_and_load_is_idempotent(
    run, land, stored_closes
):
    def run_steps(day_number):
        batch_args = f"--staging @staging --run-day {day(day_number)}"
        commands = ["stage --feed @feed --tickers A --target @features", "validate"]
        return [
            run(f"{command} {batch_args}")[0]
            for command in commands + ["load --target @features"] * 2
        ]

    land(make_deliveries("A", [1, 2]) + make_deliveries("A", [-1], first=4))
    assert [run_steps(2), run_steps(3), run_steps(4)] == [
        [0, 0, 0, 0],
        [0, 0, 0, 0],
        [0, 1, 1, 1],
    ]
    assert stored_closes() == [1, 2]


@pytest.mark.parametrize(
    "command", ["refresh --state @work", "daily-per-ticker --staging @work"]
)
def test_loads_incrementally_with_per_ticker_watermarks(
    run, land, stored_closes, command
):
    land(make_deliveries("A", [1, 2, 3]))
    command_line = (
        f"{command} --feed @feed --listings @feed --target @features --run-day"
    )
    assert (run(f"{command_line} {day(2)}")[0], stored_closes()) == (0, [1, 2])
    _, output_without_new_files = run(f"{command_line} {day(3)}")
    assert (json.loads(output_without_new_files)["rows_loaded"], stored_closes()) == (
        1,
        [1, 2, 3],
    )


def test_rebuild_preserves_unselected_tickers(run, land, stored_closes):
    command = "rebuild --feed @feed --target @features"
    land(make_deliveries("A", [1]) + make_deliveries("B", [2]))
    run(command)
    assert stored_closes() == [1, 2]
    land(make_deliveries("A", [3, 4]) + make_deliveries("B", [5, 6]))
    run(f"{command} --tickers A")
    assert stored_closes() == [3, 2]
    run(command)
    assert stored_closes() == [3, 4, 5, 6]


@pytest.mark.parametrize(
    "command", ["repair --since {}", "rebuild-splits --since {}", "upkeep"]
)
def test_table_maintenance_does_not_cause_daily_job_to_skip_days(
    spark, tmp_path, run, land, stored_closes, command
):
    daily_command = "daily --feed @feed --tickers A B --target @features --staging @staging --run-day"
    land(
        make_deliveries("A", [8, 8])
        + make_deliveries("B", [1, 2, 3, 4], fetched_at=evening_timestamp(day(2)))
    )
    run(f"{daily_command} {day(2)}")
    land(make_deliveries("A", [4, 4, 5, 6], fetched_at=evening_timestamp(day(4))))
    split = make_df(spark, CORPORATE_ACTIONS, [(1, "A", day(3), "split", 2.0)])
    split.write.parquet(str(tmp_path / "actions"))
    run(f"{command.format(day(3))} --feed @feed --actions @actions --target @features")
    assert stored_closes() == [4, 4, 1, 2]
    run(f"{daily_command} {day(4)}")
    assert stored_closes() == [4, 4, 5, 6, 1, 2, 3, 4]


def test_unadjusted_feed_requires_traded_format_and_is_split_adjusted(
    spark, tmp_path, run, stored_closes
):
    unadjusted_rows = make_deliveries("A", [8], adj_close=8.0) + make_deliveries(
        "A", [5], first=2, adj_close=5.0
    )
    create_local_dataframe(spark, unadjusted_rows, UNADJUSTED_BARS).write.parquet(
        str(tmp_path / "feed")
    )
    split = make_df(spark, CORPORATE_ACTIONS, [(1, "A", day(2), "split", 2.0)])
    split.write.parquet(str(tmp_path / "actions"))
    daily_command = f"daily --feed @feed --tickers A B --target @features --staging @in --run-day {day(2)}"
    with pytest.raises(SystemExit):
        run(daily_command)
    _, output = run(f"{daily_command} --feed-format traded --actions @actions")
    assert (json.loads(output)["tickers_silent"], stored_closes()) == (1, [4, 5])


def test_adds_indicator_to_existing_table_and_publishes_charts(
    spark, tmp_path, run, land
):
    daily_command = (
        "daily --feed @feed --tickers A --target @features --staging @staging --run-day"
    )
    land(make_deliveries("A", [10] * 16))
    run(f"{daily_command} {day(15)}")
    run("add-indicator --target @features --indicator atr_14")
    run(f"{daily_command} {day(16)}")
    run("compact --target @features")
    features = ParquetTable(spark, str(tmp_path / "features")).read_versioned()
    assert collect_sorted_tuples(features, "schema_version", "atr_14")[-2:] == [
        (1, None),
        (2, pytest.approx(2)),
    ]

    run("publish --target @features --charts @charts")
    run(
        f"lookup --charts @charts --chart macd --tickers A --start {day(16)} --output @found"
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "found"))) == [
        ("A", day(16), 0, 0)
    ]


def test_rebuild_repair_and_rebuild_splits_update_table(
    spark, tmp_path, run, land, stored_closes
):
    common_args = "--feed @feed --tickers A B --target @features --buckets 3"
    land(
        make_deliveries("A", [1])
        + make_deliveries("B", [8])
        + make_deliveries("UNCOVERED", [9])
    )
    run(f"rebuild {common_args}")
    assert stored_closes() == [1, 8]

    land(
        make_deliveries("A", [2], fetched_at=evening_timestamp(day(5)))
        + make_deliveries("B", [4])
    )
    run(f"repair {common_args} --since {day(4)}")
    assert stored_closes() == [2, 8]

    split = make_df(spark, CORPORATE_ACTIONS, [(1, "B", day(6), "split", 2.0)])
    split.write.parquet(str(tmp_path / "actions"))
    run(f"rebuild-splits {common_args} --actions @actions --since {day(6)}")
    assert stored_closes() == [2, 4]


def test_from_downloads_builds_table_and_rejects_invalid_data(
    tmp_path, run, stored_closes
):
    command = "from-downloads --feed @in --target @features"
    write_price_csv(tmp_path / "in/2024-02-02", "A", 3)
    write_price_csv(tmp_path / "in/2024-02-01", "A", 1, 2)
    exit_code, output = run(command)
    assert (exit_code, stored_closes()) == (0, [3, 2])
    assert "rows_written" in output

    write_price_csv(tmp_path / "in/2024-02-03", "A", 0)
    assert (run(command)[0], stored_closes()) == (1, [3, 2])


def test_lists_and_runs_catalog_queries(spark, tmp_path, run, data_dir):
    assert [line.split(":")[0] for line in run("list-queries")[1].splitlines()] == list(
        QUERIES
    )
    run(f"query --name max_drawdown --data {data_dir} --output @result")
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0

"""Test the command-line interface."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    list_data_files,
    day,
    event,
    feeds,
    make_dataframe,
    collect_tuples,
    write_data_folder,
)
from tillbook.cli import main
from tillbook.cli.arguments import parse_args
from tillbook.registry import LOAD_JOBS
from tillbook.sources.bronze import DayFolders
from tillbook.sources.feeds import PURCHASE

TWO_DAY_ARGS = ("--start", "2023-01-01", "--end", "2023-01-02")
THIRD_DAY_ARGS = ("--start", "2023-01-03", "--end", "2023-01-03")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("shop"),
        purchase_events=[
            event(1, "2023-01-01", purchase_status="APROVADA"),
            event(1, "2023-01-05", purchase_status="REEMBOLSADA"),
            event(None, "2023-01-05"),
        ],
        product_item_events=[event(1, "2023-01-02", item_quantity=3, price="4.25")] * 2,
        extra_info_events=[event(1, "2023-01-02", landed="01-09", subsidiary="andina")],
    )


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*argv):
        args = parse_args([str(argument) for argument in argv])
        args.action(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("bounds", [["2023-02-30"], ["2023-02-02", "2023-02-01"]])
def test_rejects_invalid_dates_before_writing(tmp_path, bounds):
    with pytest.raises(SystemExit):
        main(["replay", "no-such-folder", str(tmp_path), *bounds])
    assert not any(tmp_path.iterdir())


def test_command_cleans_up_only_its_own_checkpoints(data_dir, tmp_path):
    unrelated_file = tmp_path / "of-another-application"
    unrelated_file.touch()
    submit_args = (
        f"--master local[2] --conf spark.checkpoint.dir={tmp_path} pyspark-shell"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-m", "tillbook", "query", "scd2_history", data_dir],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": submit_args},
        text=True,
        timeout=300,
    )
    assert "andina" in stdout
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [unrelated_file]


def test_pipeline_end_to_end(spark, run, data_dir, tmp_path):
    bronze_dir = tmp_path / "bronze"
    output_dir = tmp_path / "output"
    assert run("report", output_dir).count("does not exist yet") == 2

    run("land", data_dir, bronze_dir)
    run("incremental", bronze_dir, output_dir, *TWO_DAY_ARGS, "--publish", "shop")
    assert "12.75" in run("report", output_dir, "--job", "incremental")
    assert collect_tuples(
        spark.sql("SELECT max(line) FROM shop.purchase_history_analysis")
    ) == [(2,)]

    assert "agree" in run("check", output_dir, *TWO_DAY_ARGS)
    with pytest.raises(SystemExit, match="differ"):
        run("check", output_dir, *THIRD_DAY_ARGS)

    run("rollback", output_dir, "2023-01-01")
    assert "12.75" not in run("report", output_dir, "--job", "incremental")
    run("incremental", bronze_dir, output_dir, *THIRD_DAY_ARGS, "--catch-up")
    assert "12.75" in run("report", output_dir, "--job", "incremental")

    run("stream", bronze_dir, tmp_path / "stream", "ingest")
    assert list_data_files(tmp_path / "stream/events/outcome=quarantine")
    assert (
        spark.read.parquet(str(tmp_path / "stream/events/outcome=clean")).count() == 2
    )


def test_replay_builds_fact_table_from_compacted_feeds(run, data_dir, tmp_path):
    compacted_dir = tmp_path / "compacted"
    output_dir = tmp_path / "output"
    assert "no_purchase_id" in run("screen", data_dir, tmp_path / "screened")
    run("compact", data_dir, compacted_dir)
    run("replay", compacted_dir, output_dir, "2023-01-02", "2023-01-03", "--facts")
    statement = """
    SELECT concat_ws('/', sum(item_gmv), (SELECT count(*) FROM product_item_events)) AS figures
    FROM fact_purchase"""
    assert "25.50/1" in run(
        "sql", statement, "--output", output_dir, "--data-dir", compacted_dir
    )


def test_replays_past_day_from_bronze_with_skip_history(run, data_dir, tmp_path):
    run("land", data_dir, tmp_path / "bronze")
    run(
        "replay",
        tmp_path / "bronze",
        tmp_path / "output",
        "2023-01-02",
        "--skip-history",
    )
    stdout = run("report", tmp_path / "output")
    assert "history does not exist yet" in stdout and "andina" in stdout


def test_compact_rejects_overwriting_raw_feeds(run, data_dir):
    files_before = list_data_files(data_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("compact", data_dir, data_dir)
    assert list_data_files(data_dir) == files_before


def test_rebuilt_history_needs_no_repair_and_can_track_new_column(
    spark, run, data_dir, tmp_path
):
    through_args = ("--through", "2023-01-03")
    run("rebuild", data_dir, tmp_path, *through_args)
    assert "andina" not in run(
        "repair", data_dir, tmp_path, "2023-01-03", *through_args
    )
    run("extend", data_dir, tmp_path, "2023-01-04", "--also-track", "purchase_status")
    valid_from_dates = collect_tuples(
        spark.read.parquet(str(tmp_path / "event_history")), "valid_from"
    )
    assert sorted(valid_from_dates) == [
        (day("01-01"),),
        (day("01-02"),),
        (day("01-05"),),
    ]


def test_query_accepts_parameters_as_cli_options(spark, run, data_dir, tmp_path):
    output_dir = tmp_path / "saved"
    run(
        "query",
        "gmv_as_known",
        data_dir,
        "--days",
        "2023-01-03",
        "--waits",
        0,
        6,
        "--save",
        output_dir,
    )
    actual_rows = collect_tuples(
        spark.read.parquet(str(output_dir)), "wait_days", "subsidiary"
    )
    assert set(actual_rows) == {(0, None), (6, "andina")}

    stdout = run(
        "query", "daily_status_balance", data_dir, "--days", "2023-01-06..2023-01-07"
    )
    assert stdout.count("REEMBOLSADA") == 2 and "APROVADA" not in stdout


def test_audit_validates_stored_history(run, data_dir, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        run("audit", tmp_path)
    run("replay", data_dir, tmp_path, "2023-01-02")
    assert "|1 " not in run("audit", tmp_path)
    run("replay", data_dir, tmp_path, "2023-01-01")
    assert "|1 " in run("audit", tmp_path)


def write_bronze_events(spark, bronze_dir, event_date, *purchase_ids):
    """Write one purchase event per ID, plus item and extra-info events with numeric ID 7."""
    schema = {
        **PURCHASE.schema,
        "purchase_id": "string" if isinstance(purchase_ids[0], str) else "bigint",
    }
    purchase_events = [
        event(purchase_id, event_date, purchase_status="APROVADA")
        for purchase_id in purchase_ids
    ]
    detail_events = [
        event(7, event_date, item_quantity=1, price="5.00", subsidiary="andina")
    ]
    events = {
        **feeds(spark, (), detail_events, detail_events),
        PURCHASE: make_dataframe(spark, schema, purchase_events),
    }
    DayFolders(spark, str(bronze_dir)).land(events)


@pytest.mark.parametrize(
    ("command", "options", "table"),
    [
        ("rebuild", (), "event_history"),
        ("screen", (), "accepted/purchase"),
        ("compact", (), "purchase_events.parquet"),
        ("stream", ("ingest",), "events"),
        ("stream", ("history",), "history/*-changes"),
        ("stream", ("daily-gmv",), "entries/*-changes"),
    ],
)
def test_string_ids_remain_distinct_by_default(
    spark, run, tmp_path, command, options, table
):
    write_bronze_events(spark, tmp_path / "bronze", "2023-01-01", 7)
    write_bronze_events(spark, tmp_path / "bronze", "2023-01-02", "HP-17", "007", "7")
    run(command, tmp_path / "bronze", tmp_path / "output", *options)
    output_df = spark.read.parquet(str(tmp_path / "output" / table))
    assert set(collect_tuples(output_df, "purchase_id")) == {
        ("HP-17",),
        ("007",),
        ("7",),
    }


@pytest.mark.parametrize("job", ["replay", "incremental"])
def test_history_handles_schema_drift_between_numeric_and_string_ids(
    spark, run, tmp_path, job
):
    for day_of_month, purchase_ids in enumerate(
        [(7,), ("HP-17", "007", "7"), (7, 8)], 1
    ):
        load_date = f"2023-01-0{day_of_month}"
        write_bronze_events(spark, tmp_path / "bronze", load_date, *purchase_ids)
        date_args = (
            [load_date]
            if job == "replay"
            else ["--start", load_date, "--end", load_date]
        )
        run(job, tmp_path / "bronze", tmp_path / "output", *date_args)
    history_df = LOAD_JOBS[job](spark, str(tmp_path / "output")).history.read()
    actual_rows = sorted(collect_tuples(history_df, "purchase_id", "unit_price"))
    assert actual_rows == [("007", None), ("7", 5), ("8", None), ("HP-17", None)]

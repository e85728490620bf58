"""Tests for daily partitions, schema conformance and the shared scratch directory."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    assert_same_rows,
    day,
    days,
    event,
    make_dataframe,
    collect_tuples,
)
from tillbook.sources.bronze import DayFolders
from tillbook.sources.feeds import ITEM
from tillbook.sources.schemas import conform
from tillbook.sources.workspace import CHECKPOINT_SETTING, ScratchDir, shared_root

ITEM_EVENTS = [
    event(1, "2023-01-31 10:00", item_quantity=2, price="3.50"),
    event(1, "2023-01-31 10:00", item_quantity=2, price="3.50"),
    event(None, "2023-01-30 10:00", landed="02-02"),
]


@pytest.fixture
def folders(spark, tmp_path):
    day_folders = DayFolders(spark, str(tmp_path))
    day_folders.land({ITEM: make_dataframe(spark, ITEM.schema, ITEM_EVENTS)})
    return day_folders


def february_first_partition(root: Path) -> Path:
    partition_dir = root / "product_item/year=2023/month=02/day=01"
    partition_dir.mkdir()
    return partition_dir


def test_reingesting_a_day_is_idempotent(spark, folders):
    folders.land({ITEM: make_dataframe(spark, ITEM.schema, ITEM_EVENTS[:2])})
    result_df = folders.read(ITEM, days("01-01", "12-31"))
    assert_same_rows(result_df, make_dataframe(spark, ITEM.schema, ITEM_EVENTS))


def test_missing_or_empty_partition_yields_empty_view(spark, folders, tmp_path):
    february_first_partition(tmp_path)
    for empty_day in ("02-01", "02-03"):
        folders.expose_day(ITEM, day(empty_day), "quiet_day")
        assert spark.table("quiet_day").dtypes == list(ITEM.exchange_schema.items())
        assert spark.table("quiet_day").isEmpty()


def test_multi_day_read_conforms_partition_with_schema_drift(folders, tmp_path):
    drifted_table = pa.table(
        {"note": ["x"], "purchase_value": [" 47 "], "Purchase_Id": ["8"]}
    )
    pq.write_table(drifted_table, february_first_partition(tmp_path) / "part.parquet")
    result_df = folders.read(ITEM, days("01-31", "02-02"))
    assert result_df.dtypes == list({**ITEM.schema, "purchase_id": "string"}.items())
    assert set(
        collect_tuples(result_df, "purchase_id", "purchase_value", "landing_date")
    ) == {
        ("1", Decimal("3.50"), day("01-31")),
        ("8", Decimal("47.00"), day("02-01")),
        (None, None, day("02-02")),
    }


def test_corrupt_file_fails_only_reads_of_its_partition(folders, tmp_path):
    # Simulate a corrupt Parquet file.
    (february_first_partition(tmp_path) / "part.parquet").write_bytes(
        b"not a Parquet file at all"
    )
    assert folders.read(ITEM, days("01-31")).count() == 2
    with pytest.raises(Py4JJavaError, match="footer"):
        folders.read(ITEM, days("01-31", "02-02")).count()


@pytest.mark.parametrize(
    ("target", "conversions"),
    [
        (
            "int",
            {
                " +3 ": 3,
                "-2.9": -2,
                "007": 7,
                "2147483648": None,
                "2 un": None,
                "٣": None,
            },
        ),
        (
            "double",
            {"47.0049": 47.0049, "47,00": None, "1e3": None, "NaN": None, "4\n": None},
        ),
        (
            "timestamp_ntz",
            {
                "2023-09-03": datetime(2023, 9, 3),
                "2023-03-01T04:05:06.5": datetime(2023, 3, 1, 4, 5, 6, 500000),
                "2023-03-01 04:05": None,
                "2023-03-01 04:05:06Z": None,
                "2023-02-30 04:05:06": None,
                "01/03/2023": None,
            },
        ),
    ],
)
def test_conform_casts_only_unambiguous_strings(spark, target, conversions):
    source_schema = {"text": "string", "value": "string"}
    df = make_dataframe(spark, source_schema, [(text, text) for text in conversions])
    assert (
        dict(collect_tuples(conform(df, {**source_schema, "value": target})))
        == conversions
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchDir(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.path).is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert not Path(scratch.path).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))

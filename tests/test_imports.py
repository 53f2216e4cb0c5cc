"""Tests for JDBC imports, using Spark's bundled Derby database running in memory in the session's JVM."""

import json
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millrace.plans.ingest import jobs
from millrace.sources import imports
from millrace.sources.database import connect, compute_split_points
from millrace.sources.filesystem import FileSystem
from tests.support import (
    assert_rows,
    max_partition_rows,
    read_output_lines,
    get_physical_plan,
    write_file,
)

SCHEMA = "id int, code string, land string"
CITIES = [
    (i, f"{chr(65 + i % 26)}'{i}", "USA" if i % 3 else None) for i in range(1, 61)
]


@pytest.fixture
def url(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def insert(table, url):
    def insert_rows(rows, table_name="cities"):
        writer = table(rows, SCHEMA).coalesce(1).write
        writer.option("createTableColumnTypes", "code VARCHAR(20)").jdbc(
            url, table_name, mode="append"
        )

    return insert_rows


def test_list_tables_returns_table_names(spark, url, insert, tmp_path, data_dir):
    insert([], "towns")
    insert([], "cities")
    # Dummy credentials for this test only.
    properties = write_file(
        tmp_path / "login.json", json.dumps({"user": "app", "password": "not-a-secret"})
    )
    assert jobs.list_tables(spark, url, properties=properties) == {
        "tables": ["CITIES", "TOWNS"]
    }
    assert "airports" in jobs.list_tables(spark, data_dir)["tables"]


@pytest.mark.parametrize("split_by", ["id", "code"])
def test_partitioned_read_is_complete_and_balanced(spark, url, insert, split_by):
    rows = [*CITIES, (None, "Z", "")]
    insert(rows)
    cities_df = connect(spark, url).read("cities", readers=3, split_by=split_by)
    assert_rows(cities_df, rows)
    assert cities_df.rdd.getNumPartitions() == 3 and max_partition_rows(cities_df) < 30


def test_import_writes_null_marker_and_rejects_existing_output(
    spark, url, insert, tmp_path
):
    insert(CITIES[1:3])
    jobs.import_table(spark, url, "cities", str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ["2,C'2,USA", "3,D'3,\\N"]
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.import_table(spark, url, "cities", str(tmp_path / "out"))


def test_predicate_is_pushed_down_to_database(spark, url, insert, tmp_path):
    insert(CITIES)
    database = connect(spark, url)
    predicate = F.col("code") == "C'2"
    assert "*EqualTo(code,C'2)" in get_physical_plan(
        database.read("cities").where(predicate)
    )
    assert_rows(
        imports.import_table(
            database, "cities", str(tmp_path / "out"), predicate, readers=2
        ),
        [CITIES[1]],
    )


def test_incremental_import_recovers_from_interrupted_run(
    spark, url, insert, tmp_path, monkeypatch
):
    target = tmp_path / "out"

    def run_import():
        return imports.import_increment(
            connect(spark, url), "cities", str(target), "id", start_after=1
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    insert(CITIES[:1])
    assert_rows(run_import(), [])
    insert(CITIES[1:9])
    assert_rows(run_import(), CITIES[1:9])
    first_batch_mtimes = {
        path: path.stat().st_mtime_ns for path in target.glob("batch=*/*")
    }

    insert(CITIES[9:])
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(FileSystem, "rename", raise_interrupt)
        run_import()
    assert jobs.import_new_rows(
        spark, url, "cities", str(target), "id", "1", readers=2
    ) == {"last_value": "60"}
    assert_rows(run_import(), CITIES[1:])
    assert len(list(target.glob("batch=*"))) == 2
    assert_rows(
        spark.read.schema("id int").csv(str(target)).select("id"),
        [city[:1] for city in CITIES[1:]],
    )
    assert {
        path: path.stat().st_mtime_ns for path in first_batch_mtimes
    } == first_batch_mtimes


def test_import_cells_upserts_and_preserves_other_cells(spark, url, insert, tmp_path):
    insert([(1, "A", "USA"), (2, "B", "Peru")], "earlier")
    insert([(9, "A", None), (3, "C", "")], "later")
    jobs.import_cells(
        spark, url, "earlier", str(tmp_path / "cells"), "code", "cf", readers=2
    )
    cells = imports.import_cells(
        connect(spark, url), "later", str(tmp_path / "cells"), "code", "cf", readers=3
    )
    expected = {"A": ("9", "USA"), "B": ("2", "Peru"), "C": ("3", "")}
    assert_rows(
        cells.read(),
        [
            (key, "cf", *cell)
            for key in expected
            for cell in zip(("id", "land"), expected[key])
        ],
    )


@pytest.mark.parametrize(
    "low, cuts, high",
    [
        (Decimal("-1.00"), [Decimal("2.33"), Decimal("5.67")], Decimal("9.00")),
        (date(2020, 1, 1), [date(2020, 1, 11), date(2020, 1, 21)], date(2020, 1, 31)),
        (
            datetime(2020, 1, 1),
            [datetime(2020, 1, 1, 8), datetime(2020, 1, 1, 16)],
            datetime(2020, 1, 2),
        ),
        (0.0, [0.5, 1.0], 1.5),
    ],
)
def test_compute_split_points_supports_numeric_and_temporal_types(low, cuts, high):
    assert compute_split_points(low, high, 3) == cuts

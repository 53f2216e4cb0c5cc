"""Test that streams process each file exactly once and resume after a restart. The log lines are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from millrace.cli import main
from millrace.plans.flights import jobs as flights
from millrace.plans.logs import jobs as logs
from millrace.session import changed_setting
from millrace.sources.batches import KeyedTable
from millrace.sources.text_files import read_lines
from millrace.streaming.event_log import (
    as_events,
    log_events,
    read_event_log,
    read_socket_lines,
)
from millrace.streaming.rolled_files import pack_lines
from millrace.streaming.spool import read_spool_lines
from tests.support import assert_rows, list_data_files, write_file


def request(host, time, size):
    return f"{host}\t-\t{time}\tGET\t/\t200\t{size}\n"


def test_packing_keeps_lines_in_order_across_arrow_batches(spark, table):
    lines = ["é" * (i % 7) for i in range(100)] + ["x" * 200, ""]
    with changed_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3):
        chunks = [
            row.text
            for row in pack_lines(
                table(zip(lines), "line string").coalesce(1), 50
            ).collect()
        ]
    assert "\n".join(chunks).split("\n") == lines
    assert all(50 <= len(chunk.encode()) + 1 < 63 for chunk in chunks[:-2])


def test_spooled_lines_are_written_to_rolled_files_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("millrace.cli.create_session", lambda settings: spark)
    paths = [str(tmp_path / name) for name in ("spool", "out", "progress")]
    lines = [f"request {i:03}" for i in range(100)] + ["", "", " again", " again"]
    for name, file_lines in (
        ("first", lines[:100]),
        ("second", lines[100:]),
        ("third", []),
    ):
        write_file(
            tmp_path / "spool" / name, "".join(line + "\n" for line in file_lines)
        )
        main(["spool-logs", *paths, "--roll-bytes", "240", "--files-per-batch", "1"])
    assert_rows(read_lines(spark, paths[1]), zip(lines))
    assert [file.stat().st_size for file in list_data_files(tmp_path / "out")].count(
        240
    ) == 5


def test_host_totals_are_idempotent_on_batch_replay(spark, tmp_path, monkeypatch):
    paths = [str(tmp_path / name) for name in ("spool", "hosts", "progress")]
    header = request("host", "time", "bytes")
    write_file(
        tmp_path / "spool" / "1",
        header + request("a", 50, 10) * 2 + request("b", "x", "-") + "cut\t-\n",
    )
    write_file(
        tmp_path / "spool" / "2",
        request("a", 7, 999999999999) + request("", 1, 1) + request("A", 1, " 5"),
    )
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(self, df):
        original_upsert(self, df)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        logs.track_hosts(spark, *paths, files_per_batch=1)
    logs.track_hosts(spark, *paths, files_per_batch=1)
    expected = [("a", 3, 1000000000019, 50), ("b", 1, 0, None), ("A", 1, 0, 1)]
    assert_rows(logs.get_host_table(spark, paths[1]).read(), expected)


def test_only_changed_routes_are_upserted(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("spool", "routes", "progress")]
    for name, rows in (
        ("1", "x,5,1,A,B\nx,NA,1,B,A\nx,1,1,,B\n"),
        ("2", "x, -9,1,A,B\n"),
    ):
        write_file(
            tmp_path / "spool" / name, "date,delay,distance,origin,destination\n" + rows
        )
        flights.track_routes(spark, *paths)
    assert_rows(
        flights.get_route_table(spark, paths[1]).read(),
        [("A", "B", 2, 1, -4, 5), ("B", "A", 1, 0, None, None)],
    )
    assert (
        spark.read.parquet(str(max((tmp_path / "routes").glob("batch=*")))).count() == 1
    )


def test_each_line_is_logged_as_an_event(spark, tmp_path):
    write_file(tmp_path / "spool" / "1", 'é "x"\n\n')
    log_path = str(tmp_path / "log")
    checkpoint_path = str(tmp_path / "progress")
    log_events(
        read_spool_lines(spark, str(tmp_path / "spool")), log_path, checkpoint_path
    ).awaitTermination()
    events_df = read_event_log(spark, log_path).where("received_at IS NOT NULL")
    assert_rows(events_df.select("n_bytes", "body"), [(6, 'é "x"'), (0, "")])


def test_socket_source_produces_stream_with_event_columns(spark):
    # The streaming query is never started, so no socket connection is opened.
    events_df = as_events(read_socket_lines(spark, "feed.example", 1))
    assert events_df.isStreaming and events_df.columns == [
        "received_at",
        "n_bytes",
        "body",
    ]

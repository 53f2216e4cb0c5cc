"""Round-trip tests for file and directory sources, using synthetic edge-case values."""

from datetime import date, datetime

import pytest

from millrace.session import changed_setting
from millrace.sources import delimited, text_files
from millrace.sources.batches import BatchDirectory, KeyedTable
from millrace.sources.documents import DocumentStore
from millrace.sources.layout import partition_into_sorted_files
from millrace.sources.libsvm import parse_sparse_vectors
from millrace.sources.tables import repartition_small_scan
from tests.support import (
    assert_rows,
    list_data_files,
    read_output_lines,
    get_physical_plan,
    write_file,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    '"',
    '""',
    "a,b",
    "\\N",
    "\\",
    "\\\\n",
    "a\nb\r\nc\r",
    "#",
    "NA",
    "é😀",
]


def test_export_round_trip_preserves_all_values(spark, table, tmp_path):
    rows = [
        (text, None if text is None else 0.1, date(9999, 1, 1), datetime.max)
        for text in EDGE_CASE_TEXTS
    ]
    df = table(rows, "t string, x double, d date, m timestamp_ntz")
    delimited.write_export(df, str(tmp_path / "out"))
    assert len(read_output_lines(tmp_path / "out")) == len(rows)
    assert_rows(delimited.read_export(spark, str(tmp_path / "out"), df.schema), rows)


def test_schema_is_inferred_across_files_with_matching_columns(spark, tmp_path):
    paths = [
        write_file(tmp_path / "train.csv", 'id,note,y\n1," a,""b""\nc ",2.5\n2,NA,3\n'),
        write_file(tmp_path / "test.csv", 'id,note,y\r\n3,"",\r\n'),
        write_file(tmp_path / "new.csv", "note,id\nx,4\n"),
    ]
    combined_df = delimited.read_with_inferred_schema(spark, paths)
    assert combined_df.dtypes == [("id", "int"), ("note", "string"), ("y", "double")]
    assert_rows(
        combined_df,
        [(1, ' a,"b"\nc ', 2.5), (2, "NA", 3.0), (3, None, None), (4, "x", None)],
    )


def test_lines_are_numbered_across_input_splits_in_file_name_order(spark, tmp_path):
    lines = [f"line {i}" if i % 9 else "" for i in range(120)]
    write_file(tmp_path / "in" / "a.txt", "\r".join(lines[:5]))
    write_file(tmp_path / "in" / "a.txt2", "\r\n".join(lines[5:100]) + "\r\n")
    write_file(tmp_path / "in" / "b.txt", "\n".join(lines[100:]))
    with changed_setting(spark, "spark.sql.files.maxPartitionBytes", 90):
        numbered_df = text_files.read_numbered_lines(spark, str(tmp_path / "in"))
    assert_rows(numbered_df.select("line_id", "line"), enumerate(lines))


def test_sorted_output_has_requested_file_count(spark, tmp_path):
    for name, n_files in (("one", 1), ("several", 3)):
        text_files.write_lines(
            partition_into_sorted_files(spark.range(99, -1, -1), ["id"], n_files),
            "id",
            str(tmp_path / name),
        )
        assert len(list_data_files(tmp_path / name)) == n_files
        assert read_output_lines(tmp_path / name) == [str(i) for i in range(100)]


def test_scan_is_repartitioned_only_below_default_parallelism(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("millrace.sources.tables.MIN_BYTES_PER_TASK", 10)
    for name, n_files, expect_shuffle in (
        ("one file", 1, True),
        ("many", spark.sparkContext.defaultParallelism, False),
    ):
        spark.range(1000, numPartitions=n_files).write.parquet(str(tmp_path / name))
        assert (
            "Exchange"
            in get_physical_plan(
                repartition_small_scan(spark.read.parquet(str(tmp_path / name)), "id")
            )
        ) == expect_shuffle


def test_parse_sparse_vectors_accepts_any_numeric_label(table):
    lines_df = table([("-1.5 2:1e-3",), ("+1",), ("1 3:1",), ("x 1:1",)], "line string")
    assert_rows(
        parse_sparse_vectors(lines_df, width=2), [(-1.5, [2], [0.001]), (1.0, [], [])]
    )


def test_failed_batch_is_not_committed(spark, tmp_path):
    batches = BatchDirectory(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), batches.new_batch(run=1) as batch_path:
        spark.range(3).write.parquet(batch_path)
        raise KeyboardInterrupt
    assert (batches.numbers(), batches.latest_note()) == ([], {})


def test_upserts_replace_rows_by_key_before_and_after_compaction(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path / "t"), ["k"], compact_after=2)
    with pytest.raises(FileNotFoundError):
        keyed_table.read()
    expected = {}
    for updates in (
        {"a": 1, "b": 1, None: 1},
        {"a": None},
        {"c": 3, None: 3},
        {"b": 4},
    ):
        keyed_table.upsert(table(updates.items(), "k string, v int").coalesce(1))
        expected |= updates
        assert_rows(keyed_table.read(), expected.items())
    assert len({path.split("/")[-2] for path in keyed_table.read().inputFiles()}) == 2


def test_keyed_table_batch_count_stays_bounded(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"], compact_after=1)
    for i in range(6):
        keyed_table.upsert(table([(i % 4, i)], "k int, v int"))
        assert len(BatchDirectory(spark, str(tmp_path)).numbers()) <= 3
    assert_rows(keyed_table.read(), [(0, 4), (1, 5), (2, 2), (3, 3)])


def test_document_store_round_trip_preserves_bytes(spark, tmp_path):
    contents = {"a b%.txt": b"1\n2\r\n3\n", "empty +%41.txt": b"", "é.bin": b"\xff\x00"}
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    store = DocumentStore.ingest(spark, str(tmp_path / "in"), str(tmp_path / "store"))
    assert_rows(
        store.listing(), [(name, len(content)) for name, content in contents.items()]
    )
    assert {name: store.fetch(name) for name in contents} == contents
    tails_df = store.tails(2).where("file_name LIKE '%.txt'")
    assert_rows(
        tails_df, [("a b%.txt", 7, 3, "2\r\n3\n"), ("empty +%41.txt", 0, 0, "")]
    )
    with pytest.raises(KeyError):
        store.fetch("missing.txt")

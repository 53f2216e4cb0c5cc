"""Edge-case rows added to the test tables. All are synthetic, and many are intentionally malformed."""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_FREE_ID = 10**10


def _with_ids(rows: list[tuple]) -> list[tuple]:
    return [(FIRST_FREE_ID + 3 * i, *row) for i, row in enumerate(rows)]


def _page_row(
    category: str | None, score: str | None, fill_value: str | None, label: int | None
) -> tuple:
    return ("http://page.example", "{}", category, score, *[fill_value] * 21, label)


def _line_item_row(
    order_key: int,
    line_no: int | None,
    quantity: float | None,
    price: float | None,
    status: str | None,
) -> tuple:
    return (
        order_key,
        None,
        None,
        line_no,
        quantity,
        price,
        None,
        None,
        None,
        status,
        datetime(1999, 12, 31, 23, 59),
    )


_HEADER = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"

EDGE_CASE_ROWS = {
    "departure_delays": [
        (None, None, None, None, None),
        ("02291200", "2147483647", "-5", "SEA", "SFO"),
        ("12312359", "2147483647", "2147483648", "SEA", "SFO"),
        ("01012400", "-2147483648", "1.5", "SEA", "SEA"),
        ("3090230", "\t+7 ", "007", "SEA", "ZZ1"),
        ("01010160", "1e2", "٣", "ZZ1", "ZZ2"),
        (" 1011200", "101", "", "ZZ2", "nowhere"),
        ("01011200\n", "5\n", "- 5", "", ""),
        *[("06151200", None, "10", "ZZ2", "SEA")] * 3,
    ],
    "airports": [
        ("ZZ1", None, None, "AA", "Canada", math.nan, None),
        ("ZZ1", 'The "Field", East', "Émeraude", None, "Canada", 40.0, 1.0),
        ("ZZ1", " padded ", "Émeraude", "WA", "USA", 40.000001, -0.0),
        ("ZZ2", "\\N", "", "BC", "USA", math.nan, 1e-7),
        ("ZZ2", "two\nlines\r\\n\\", "#", "BC", "USA", 48.0, None),
        ("#Z3", "", '""', "BC", "USA", 48.0, None),
        (None, None, None, "WA", "USA", 47.0, None),
    ],
    "web_logs": [
        *[
            (log, "odd.tsv", line)
            for log in ("july", "august", "august")
            for line in ("", " ", "\t\t", _HEADER)
        ],
        ("july", "odd.tsv", "hostel.example\t-\t1\tGET\t/bytes\t200\t5"),
        ("july", "odd.tsv", "tabless"),
        (
            "august",
            "odd.tsv",
            'tabless\t-\t 12 \tGET\t/"é\t99999999999\t9223372036854775808\textra',
        ),
        *[("august", "odd.tsv", "only in august")] * 3,
        ("september", "odd.tsv", "only in august"),
    ],
    "movie_users": _with_ids(
        [
            (None, None, None, None),
            (" 85", "", "", " AB1"),
            ("2147483647", "m", "Éclair maker", "ZZ9 1AA"),
            ("-2147483648", "F ", "😀", "ZZ8"),
            ("35.0", "F", "￮", "ZZ7 "),
        ]
    ),
    "postcodes": _with_ids(
        [
            ("ZZ9", "a", "Old"),
            ("ZZ9", "b", None),
            ("ZZ8", "c", ""),
            (None, None, "None"),
        ]
    ),
    "movies": _with_ids(
        [
            (None, None, None, None, None),
            ("", "", None, None, []),
            ("   ", "-12", None, None, [None, 1, 2, 1]),
            (" the Straße  😀￮ (a) b ", "01-Jan-1900", None, None, [None]),
            ("(Leading) bracket, the", "1995 ", None, None, [1] * 19),
            ("tab\there\nDead Dead", "x+007", None, None, [0] * 19),
        ]
    ),
    "movie_ratings": _with_ids(
        [
            (None, None, None, None),
            (FIRST_FREE_ID, None, None, -1),
            (FIRST_FREE_ID + 3, FIRST_FREE_ID, 5, None),
            (FIRST_FREE_ID + 3, FIRST_FREE_ID, 2, 2**63 - 1),
            (FIRST_FREE_ID + 3, -1, 10, -(2**63)),
        ]
    ),
    "page_features": _with_ids(
        [
            _page_row(None, None, None, None),
            _page_row("", '"0.5"', "1e999", 1),
            _page_row('""', " .5e0 ", "Infinity", 0),
            _page_row("Émigré", "-0", "1d", 1),
            _page_row("?", "0.0", "0x10", 0),
            _page_row("?", "1.", '"+2"', 2),
        ]
    ),
    "outlet_sales": _with_ids(
        [
            ("train", *[None] * 12),
            ("train", "fdx", -0.0, "", 0.0, "Odd", None, "ODD", None, "", "", "", 5.0),
            (
                "test",
                "fdx",
                0.0,
                "LF ",
                None,
                "Odd",
                None,
                "ODD",
                2020,
                "NA",
                None,
                "Kiosk",
                None,
            ),
            (
                "train",
                None,
                1.0,
                "reg",
                0.1,
                "Old",
                None,
                "ODD",
                2013,
                "high",
                "Tier 1",
                None,
                0.0,
            ),
            (
                "test",
                ' a, "b" ',
                1e-7,
                '"',
                1e21,
                "one\r\ntwo\rthree\n",
                1.0,
                "\\",
                -1,
                " ",
                "é",
                '\\"',
                None,
            ),
            (
                "other",
                "DR",
                1.0,
                "reg",
                0.1,
                "Other",
                1.0,
                "ODD",
                2013,
                None,
                "Tier 1",
                None,
                7.0,
            ),
        ]
    ),
    "libsvm_lines": _with_ids(
        [
            ("binary", line)
            for line in (
                *(
                    "1",
                    "  0   3:0  40:-2.5e1 ",
                    "1 1:0",
                    "2 1:1",
                    "1 0:1",
                    "1 41:1",
                    "1 2:1 2:1",
                    "1 3:1 2:1",
                ),
                *(
                    "1 1:1e999",
                    "1 1:NaN",
                    "1 1:",
                    "1\t1:1",
                    "1 99999999999:1",
                    "1 1:1 # note",
                    "1:1",
                ),
                *("+1.0 5:3e-200 6:-4e-200", "0.5 1:1"),
            )
        ]
    ),
    "dept_emp": [
        (FIRST_FREE_ID, "d001", date(1990, 1, 1), date(9999, 1, 1)),
        (FIRST_FREE_ID, "d002", date(1995, 1, 1), date(1996, 1, 1)),
        (FIRST_FREE_ID + 1, "d001", date(1995, 1, 1), date(1996, 1, 1)),
        (FIRST_FREE_ID + 1, "d002", date(1995, 1, 1), date(1996, 1, 1)),
    ],
    "sql_dump_lines": _with_ids(
        [
            ("odd.dump", line)
            for line in (
                "('before any table'),",
                "INSERT INTO `departments` VALUES ('cut",
                r"('d100','NULL'),",
                r"('d101','NULL'),",
                r"('d100','it\'s \\ \n (a),b);'),",
                "(NULL,NULL),",
                "(NULL,NULL),",
                "('d102'),",
                "('d103', 'spaced'),",
                "('d104','trailing'), ",
                "(),",
                "INSERT INTO `t2 'x'` VALUES (-1.50,'',NULL);",
                "INSERT INTO `dept_manager` VALUES ",
                "('01','d101','2001-02-30',NULL);",
                "INSERT INTO `titles` VALUES (1,'"
                + "long, " * 5000
                + "','2001-01-01',NULL);",
            )
        ]
    ),
    "documents": _with_ids(
        [
            (text, None, None, None)
            for text in (
                *(
                    None,
                    "",
                    "\n",
                    "\r\n\r",
                    " ",
                    "at\r\nbat \rcat,cat  cat\n\n",
                    "line at\x85😀😀😀",
                ),
                "+007\t-1\x0b999999999999999999\x0c1000000000000000000 1.5 ٣\xa01 "
                + "999999999999999999 " * 12,
            )
        ]
    ),
    "embeddings": [
        (-5, None, 0),
        (-4, [0.0] * 64, 0),
        (-3, [math.nan] + [1.0] * 63, 0),
        (-2, [None] + [1.0] * 63, 0),
        (-1, [1.0] * 64, 0),
        *_with_ids(
            [
                ([1.0] * 64, 0),
                ([1.0] * 64, 0),
                ([1.0] * 63, 0),
                ([-math.inf] + [1.0] * 63, 0),
            ]
        ),
    ],
    "orders": _with_ids(
        [
            (None, None, None, None, None),
            (1, "O", math.nan, datetime(1980, 6, 1), None),
            (1, "O", -5.0, datetime(1981, 12, 31, 23, 59), None),
        ]
    ),
    "lineitem": [
        _line_item_row(FIRST_FREE_ID, None, None, None, None),
        _line_item_row(-1, -2, 2.5, 1000.0, "o"),
        _line_item_row(-1, 3, -6.0, 1000.01, None),
        _line_item_row(-2, 0, None, 9e9, "O"),
    ],
    "part": _with_ids([(None, None, None, None, 1.5), (None, None, None, -7, None)]),
}


def write_tables(source_dir: str, target_dir: Path, with_rows: bool) -> str:
    """Copy the tables from ``source_dir`` with edge-case rows added, or write them empty if ``with_rows`` is false."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([edge_cases, table]) if with_rows else table[:0],
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)

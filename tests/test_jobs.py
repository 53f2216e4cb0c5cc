"""End-to-end tests for CLI commands, from raw input files to outputs. All test data is synthetic."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from millrace.cli import JOBS, build_parser, main
from millrace.operators.custom import make_udf
from millrace.plans.sales.jobs import read_sales
from millrace.plans.sales.preparation import features
from millrace.sources.sql_dump import read_dump_table
from tests.support import assert_rows, list_data_files, read_output_lines, write_file

DEPARTURES_CSV = """date,delay,distance,origin,destination
01011245,6,602,SEA,SFO
01011245,6,602,SEA,SFO
1020600, -8,NA,SFO,YVR
TBD,1,1,SEA,XXX
"""
AIRPORT_CODES_TSV = (
    "City\tState\tCountry\tIATA\r"
    "Seattle\tWA\tUSA\tSEA\rBay\tCA\tUSA\tSFO\rVancouver\tBC\tCanada\tYVR\rIdle\t\tUSA\tIDL"
)
WORLD_AIRPORTS_CSV = '1,"North, ""Old"" Field","Nome","Canada","A","B",64.5,1\n2,"South","Lima","Peru","C","D",-12,2\n'
LOG_HEADER = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes\n"
SALES_COLUMNS = (
    "Item_Identifier,Item_Weight,Item_Fat_Content,Item_Visibility,Item_Type,Item_MRP,Outlet_Identifier,"
    "Outlet_Establishment_Year,Outlet_Size,Outlet_Location_Type,Outlet_Type"
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a helper that runs a CLI command in the test Spark session and parses the JSON report it prints."""
    monkeypatch.setattr("millrace.cli.create_session", lambda settings: spark)

    def run_command(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def file(tmp_path):
    return lambda name, text: write_file(tmp_path / "in" / name, text)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def parquet(spark, path):
    return spark.read.parquet(str(path))


def test_cli_help_lists_every_job():
    usage = build_parser().format_help()
    assert all(job.__name__.replace("_", "-") in usage for job in JOBS)


def test_session_config_can_be_overridden():
    args = build_parser().parse_args(
        ["--conf", "spark.sql.session.timeZone", "CET", "sum-numbers", "texts"]
    )
    assert dict(args.conf) == {"spark.sql.session.timeZone": "CET"}


def test_queries_can_be_listed_and_run(spark, run, data_dir, out, capsys):
    main(["--list-queries"])
    assert "top_routes\n    The twenty busiest routes." in capsys.readouterr().out
    run("run-query", "user_age_histogram", data_dir, out)
    assert parquet(spark, out).count() == 17


def test_run_sql_registers_tables_and_library_functions(spark, run, data_dir, out):
    run(
        "run-sql",
        "SELECT trailing_year(release_date) AS y FROM movies WHERE release_date = 'x+007'",
        data_dir,
        out,
    )
    assert_rows(parquet(spark, out), [(7,)])


def test_flight_jobs(spark, run, file, out):
    inputs = file("departures.csv", DEPARTURES_CSV), file(
        "codes.txt", AIRPORT_CODES_TSV
    )
    assert run("build-flight-graph", *inputs, out / "graph") == {
        "n_vertices": 3,
        "n_edges": 3,
    }
    sql_df = spark.sql(
        "SELECT country, string(local_time), delay FROM flight_edges JOIN flight_vertices ON id = dst"
    )
    assert_rows(
        sql_df,
        [("USA", "2014-01-01 12:45:00", 6)] * 2
        + [("Canada", "2014-01-02 06:00:00", -8)],
    )
    with pytest.raises(FileExistsError):
        run("build-flight-graph", *inputs, out / "graph")

    assert list(run("report-flights", *inputs, out / "report").values()) == [
        3,
        3,
        1,
        2,
        6,
    ]
    assert read_output_lines(out / "report" / "top_routes")[1:] == [
        "SEA,SFO,2,1",
        "SFO,YVR,1,2",
    ]
    run(
        "find-routes",
        *inputs,
        out / "routes",
        "id = 'SEA'",
        "--goal",
        "country = 'Canada'",
    )
    assert "YVR,SEA>SFO>YVR,2,2.0" in read_output_lines(out / "routes")
    run("attach-origin-states", *inputs, out / "states")
    assert read_output_lines(out / "states")[-1] == "SEA,TBD,WA"


def test_departures_are_numbered_and_split_evenly_across_files(run, file, out):
    assert run(
        "number-departures", file("departures.csv", DEPARTURES_CSV), out, "--files", 2
    ) == {"n_rows": 4}
    row_numbers = [
        [line[0] for line in path.read_text().splitlines()[1:]]
        for path in list_data_files(out)
    ]
    assert row_numbers == [["0", "1"], ["2", "3"]]


def test_airport_jobs(run, file, out):
    airports = file("world.csv", WORLD_AIRPORTS_CSV)
    assert run("list-northern-airports", airports, out / "north") == {
        "n_lines": 2,
        "n_fields": 16,
    }
    assert read_output_lines(out / "north") == ['North, "Old" Field, 64.5']
    run("list-country-airports", airports, out / "peru", "Peru")
    assert read_output_lines(out / "peru") == ["South, Lima, Peru"]
    with pytest.raises(AnalysisException, match="already exists"):
        run("list-country-airports", airports, out / "peru", "Peru")
    run(
        "list-state-airports",
        file("codes.txt", AIRPORT_CODES_TSV),
        out / "states",
        "WA",
        "BC",
    )
    assert [line[-3:] for line in read_output_lines(out / "states")[1:]] == [
        "SEA",
        "YVR",
    ]


def test_log_jobs(spark, run, file, out):
    july = file("july.tsv", LOG_HEADER + "a\t1\n\nb\t1\n")
    august = file("august.tsv", LOG_HEADER + "a\t1\nb\t2\nb\t2")
    expected = {
        ("merge-logs", july, august): ["", "a\t1", "a\t1", "b\t1", "b\t2", "b\t2"],
        ("intersect-logs", july, august): ["a\t1"],
        ("intersect-logs", "--hosts", july, august): ["a", "b"],
        ("subtract-logs", august, july): ["b\t2", "b\t2"],
    }
    for i, (command, lines) in enumerate(expected.items()):
        run(*command, out / str(i))
        assert sorted(read_output_lines(out / str(i))) == lines

    for name in ("sample", "again"):
        run("sample-logs", july, august, out / name, "--fraction", 20, "--seed", 1)
    assert (
        read_output_lines(out / "sample") == read_output_lines(out / "again")
        and len(set(read_output_lines(out / "sample"))) == 4
    )
    run("parse-logs", august, out / "parsed", "--schema", "who string, n int")
    assert_rows(parquet(spark, out / "parsed"), [("a", 1, 2), ("b", 2, 2), ("b", 2, 2)])


def test_text_jobs(spark, run, file, out, tmp_path):
    file("a.txt", "b a b 12\r\n\nb")
    file("b.txt", "a -2\n")
    file("empty.txt", "")
    input_dir = tmp_path / "in"
    assert run("count-words", input_dir, out / "words") == {
        "n_distinct": 5,
        "n_words": 8,
        "largest": [3, "b"],
    }
    assert read_output_lines(out / "words") == [
        "(1, )",
        "(1, -2)",
        "(1, 12)",
        "(2, a)",
        "(3, b)",
    ]
    totals = run("total-texts", input_dir, "--containing", "b")
    assert totals == {
        "n_files": 3,
        "n_lines": 4,
        "n_tokens": 8,
        "n_chars": 13,
        "lines_with_b": 2,
    }
    assert run("sum-numbers", input_dir) == {
        "n_numbers": 2,
        "total": "10",
        "n_rejected": 5,
    }
    run("search-texts", input_dir, "a -", out / "found")
    assert read_output_lines(out / "found") == ["a -2"]
    run("weigh-terms", input_dir, out / "weights")
    tfidf_df = (
        parquet(spark, out / "weights").where("term = 'a'").select("tf", "df", "weight")
    )
    assert_rows(tfidf_df, [(1, 2, math.log(4 / 3))] * 2)
    assert run("list-text-files", input_dir, out / "files") == {"n_files": 3}
    run("weigh-terms", input_dir, out / "hashed", "--hashed", "--by-line")
    assert_rows(
        parquet(spark, out / "hashed").select("line_id", "n_terms"),
        enumerate([4, 0, 1, 2]),
    )
    run("learn-word-vectors", file("c.txt", "x y\n" * 5 + "z"), out / "vectors")
    assert_rows(
        parquet(spark, out / "vectors").select("word", "occurrences"),
        [("x", 5), ("y", 5)],
    )


def test_movie_jobs(spark, run, file, out):
    movies = file(
        "movies",
        '1|"Big" Sleep (1946)|01-Jan-1946||u|0|1\n2|Sleep (1963)|01-Jan-1963||u\n3|unknown||||1\n',
    )
    assert run("profile-movies", movies, out / "p") == {
        "mean_year": 1954,
        "median_year": 1954,
        "n_still_unknown": 0,
    }
    assert read_output_lines(out / "p" / "per_year")[1:] == [
        "1900,,1",
        "1946,52,1",
        "1963,35,1",
    ]
    report = run("encode-titles", movies, out / "t", "--look-up", "Sleep", "Wake")
    assert report == {"n_terms": 3, "indices": {"Sleep": 1, "Wake": None}}
    assert_rows(
        parquet(spark, out / "t" / "vectors"),
        [(1, 3, [0, 1]), (2, 3, [1]), (3, 3, [2])],
    )
    assert list(
        run("find-similar-words", file("sequels", "1|Dead Calm\n" * 5), "Dead")
    ) == ["Calm"]


def test_user_jobs(spark, run, file, out):
    run(
        "profile-users",
        file("users", "1|24|M|cook|A1\n2|n/a|F|cook|A1\n3|53|F|writer|B2\n"),
        out / "users",
    )
    assert read_output_lines(out / "users" / "occupations")[1:] == [
        "writer,1,3,2,2,2",
        "cook,2,3,2,2,2",
    ]
    assert_rows(
        parquet(spark, out / "users" / "occupation_dictionary"),
        [("cook", 0, 2), ("writer", 1, 1)],
    )

    addresses = file(
        "addresses.csv",
        'When,A,Name,B,Postcode\r1,,"Shed, The",,AB1 2CD\r2,,x,,ZZ9\r3,,y,,',
    )
    postcodes = file("postcodes.csv", 'AB1,,,,,,,Old\nAB1,,,,,,"a,b","North, Far"\n')
    run("count-addresses", addresses, postcodes, out / "regions")
    assert sorted(read_output_lines(out / "regions")[1:]) == [
        '"North, Far",1',
        "Unknown,1",
    ]


def test_rating_jobs(run, file, out):
    lines = [
        "10\t5\t4\t0",
        "9\t7\t5\t43200",
        "10\t3\t4\t1",
        "10\t1\t2\t2",
        "9\t2\t1\t3",
        "8\t1\t1\t4",
    ]
    ratings = file("ratings.tsv", "\n".join(lines))
    run("profile-ratings", ratings, out / "profile")
    assert read_output_lines(out / "profile" / "per_user")[1:] == ["8,1", "9,2", "10,3"]
    run("fold-ratings", ratings, out / "folds", "--folds", 3)
    assert read_output_lines(out / "folds" / "fold-1" / "test") == [lines[1], lines[0]]
    assert read_output_lines(out / "folds" / "fold-1" / "train") == lines[:1:-1]
    run("hold-out-ratings", ratings, out, "late", 2, 3, "--cap", 2)
    assert read_output_lines(out / "late" / "test") == [lines[3], lines[2]]
    assert read_output_lines(out / "late" / "train") == [lines[i] for i in (5, 4, 1, 0)]


def test_order_and_price_jobs(run, file, out):
    orders = file(
        "orders.csv",
        "1,2013-07-25 00:00:00.0,7,CLOSED\n2,2013-07-26 00:00:00.0,8,OPEN\n",
    )
    run(
        "find-empty-orders",
        orders,
        file("items.csv", "5,1,9\n6,1,9\n7,x\n"),
        out / "empty",
    )
    assert read_output_lines(out / "empty") == ["2,2013-07-26T00:00:00.000,8,OPEN"]
    prices = file(
        "prices.csv", "2018-01-02,1.5,9\n2018-12-31,2.5,3\n2019-01-01,1,null\n"
    )
    run("find-yearly-highs", prices, out / "highs", "--price-field", 2)
    assert read_output_lines(out / "highs") == ["(2018, 9.0)"]
    run(
        "average-listings",
        file("homes.csv", "Id,Town,Price,Bedrooms\n1,a,100,3\n2,b,200,3\n" * 2),
        out / "homes",
    )
    assert read_output_lines(out / "homes")[1:] == ["3,4,600.0,150.0"]


def test_sales_jobs(spark, run, file, out):
    train_rows = "".join(
        f"FD{p},,LF,0,Teas,{p},O1,1999,,Tier 1,Grocery Store,{3 * p}\n"
        for p in range(1, 6)
    )
    train = file("train.csv", f"{SALES_COLUMNS},Item_Outlet_Sales\n{train_rows}")
    test = file(
        "test.csv",
        f"{SALES_COLUMNS}\nDR1,2.5,reg,0.6,Teas,10,O1,1999,High,Tier 1,Grocery Store\n",
    )

    imputed = dict.fromkeys(
        ["item_weight", "item_visibility", "outlet_size"],
        {"missing_before": 5, "missing_after": 0},
    )
    assert run("prepare-sales", train, test, out / "prepared") == imputed
    assert parquet(spark, out / "prepared" / "test").count() == 1
    assert sorted(read_output_lines(out / "prepared" / "families")[1:]) == [
        "Drinks,1",
        "Food,5",
    ]
    report = run("predict-sales", train, test, out / "predicted")
    assert (report["model"]["r2"], report["baseline"]["r2"]) == pytest.approx((1, 0))
    assert parquet(spark, out / "predicted").where(
        "NOT is_train"
    ).first().prediction == pytest.approx(30)
    run("profile-sales", train, test, out / "profile")
    assert read_output_lines(out / "profile" / "sales_by_outlet_type")[1:] == [
        "Grocery Store,5,45.0,9.0"
    ]

    load_report = run(
        "load-delimited",
        "file://" + file("bare.csv", "1,x\n2.5,y\n"),
        out / "bare",
        "--no-header",
    )
    assert load_report == {"schema": {"_c0": "double", "_c1": "string"}, "n_rows": 2}


@pytest.fixture
def pages(file):
    """Write a pages TSV file with a header, in which one feature perfectly predicts the label."""

    def make_page_line(i):
        fields = [
            "http://page.example",
            i,
            '{"a": 1}',
            "?",
            "?",
            i % 2,
            1,
            *[0] * 19,
            i % 2,
        ]
        return "\t".join(f'"{field}"' for field in fields) + "\n"

    return file(
        "pages.tsv",
        "url\turlid\tboilerplate\n" + "".join(map(make_page_line, range(60, 0, -1))),
    )


@pytest.mark.parametrize("algorithm", ["LR", "RF", "GBT", "NB", "SVM"])
def test_classify_pages_supports_each_algorithm(run, pages, out, algorithm):
    report = run("classify-pages", algorithm, pages, out, "--files", 2)
    assert (
        report["accuracy"],
        report["converged"],
        len(list_data_files(out / "labels")),
    ) == (1, True, 2)


def test_pages_with_invalid_ids_are_reported_and_quarantined(
    run, pages, file, out, tmp_path
):
    file("more.tsv", "http://page.example\tseven\nno tabs\n")
    assert run("export-page-predictions", tmp_path / "in", out / "export") == {
        "n_unreadable": 2
    }
    assert read_output_lines(out / "export-unreadable") == [
        "http://page.example\tseven",
        "no tabs",
    ]
    assert read_output_lines(out / "export" / "predictions") == ["1.0", "0.0"] * 30


def test_headerless_file_is_copied_and_imported_with_inferred_schema(run, file, out):
    uri = "file://" + str(
        file("rows.csv", f"1,NaN,2020-02-29,2021-02-29,,{2**70}\n-2,1e3,,x,,1\n")
    )
    report = run("load-headerless", uri, out / "db" / "rows.parquet", "--copy-first")
    assert list(report["schema"].values()) == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
        "string",
    ]
    assert [column["max_value"] for column in report["columns"]] == [
        1,
        1000,
        None,
        None,
        None,
        2**70,
    ]
    null_counts = dict(zip(report["schema"], [0, 0, 1, 0, 2, 0]))
    assert run("import-database", out / "db", out / "copy") == {
        "rows": {"n_rows": 2, "n_null": null_counts}
    }
    with pytest.raises(FileExistsError):
        run("import-database", out / "db", out / "copy")


def test_compact_logs_writes_evenly_sized_files(run, file, out, tmp_path):
    for i in range(5):
        file(f"{i}.log", "same\n" * 2 * 4**i)
    assert run("compact-logs", tmp_path / "in", out, "--files", 2) == {
        "files_before": 5,
        "files_after": 2,
    }
    assert [path.read_text() for path in list_data_files(out)] == ["same\n" * 341] * 2


def test_report_pay_aggregates_salaries_from_sql_dump(run, file, out):
    tuples = {
        "employees": [
            "1,NULL,'A','B','F',NULL",
            "1,NULL,'A','B','M',NULL",
            "2,NULL,'C','D','F',NULL",
        ],
        "titles": [
            "1,'Old',NULL,'2001-01-01'",
            "1,'Boss',NULL,'9999-01-01'",
            "2,'Boss',NULL,'9999-01-01'",
        ],
        "salaries": [
            "1,-5,NULL,'9999-01-01'",
            "1,70,NULL,'9999-01-01'",
            "2,50,NULL,NULL",
        ],
    }
    dump = "".join(
        f"INSERT INTO `{name}` VALUES ({values});\n"
        for name in tuples
        for values in tuples[name]
    )
    run("report-pay", file("staff.dump", dump), out)
    assert read_output_lines(out) == [
        "title,gender,n_employees,total_salary,mean_salary",
        "Boss,F,1,70,70.0",
    ]


def test_cross_validate_ratings_reports_metrics_per_fold(run, file):
    report = run(
        "cross-validate-ratings",
        file("ratings.tsv", "1\t1\t5\t0\n2\t2\t2\t0\n"),
        "--folds",
        2,
    )
    assert [
        (fold["n_train"], fold["rmse"], fold["mean_rmse"]) for fold in report["folds"]
    ] == [(1, 3, 3)] * 2


def test_page_jobs(spark, run, pages, out):
    assert run("clean-pages", pages, out / "clean") == {"n_unreadable": 0}
    assert_rows(
        spark.sql(
            "SELECT count(*), sum(avglinksize), sum(features[1]) FROM clean_pages"
        ),
        [(60, 30.0, 30.0)],
    )

    report = run("classify-pages", "DT", pages, out / "tree")
    assert (report["measured_on"], report["accuracy"], report["mse"]) == (
        "held-out pages",
        1,
        0,
    )
    assert len(list_data_files(out / "tree" / "pairs")) == 1
    assert read_output_lines(out / "tree" / "pairs")[:3] == [
        "prediction,label",
        "1.0,1.0",
        "0.0,0.0",
    ]
    assert (
        read_output_lines(out / "tree" / "predictions")
        == read_output_lines(out / "tree" / "labels")
        == ["1.0", "0.0"] * 30
    )
    assert (
        run("measure-scores", out / "tree" / "scores", out / "curves")["area_roc"] == 1
    )
    with pytest.raises(ValueError, match="LR, DT, RF, GBT, NB, SVM"):
        run("classify-pages", "KNN", pages, out / "none")

    weights = run(
        "fit-page-weights", pages, out / "margins", "--iterations", 1, "--step", 2
    )
    assert weights.pop("avglinksize") == pytest.approx((59 / 60) ** 0.5) and set(
        weights.values()
    ) == {0}
    assert {
        row["area_roc"]
        for row in run("run-page-experiment", "smoothing", pages)["smoothing"]
    } == {0.5}


def test_vector_jobs(spark, run, file, out):
    vectors = file("vectors.txt", "# note\n1 1:\n" + "1 1:4\n0 2:3\n" * 10)
    assert run("scale-vectors", vectors, out / "a", 3) == {
        "n_vectors": 20,
        "n_skipped": 2,
    }
    run("scale-vectors", vectors, out / "b", 3, "--figures", out / "a" / "figures")
    assert_rows(
        parquet(spark, out / "b" / "scaled"),
        parquet(spark, out / "a" / "scaled").collect(),
    )
    run("normalize-vector-files", vectors, out / "unit", 3)
    assert_rows(parquet(spark, out / "unit").select("unit_value").distinct(), [(1.0,)])

    report = run("fit-vector-logistic", vectors, out / "logistic", 3)
    assert (
        report["area_roc"] == 1
        and report["objective_history"][0] > report["objective_history"][-1]
    )
    assert (
        run(
            "fit-vector-network", vectors, out / "network", 3, 4, 2, "--iterations", 10
        )["test_accuracy"]
        == 1
    )


def test_sql_dump_jobs(spark, run, file, out, tmp_path):
    file(
        "a.dump",
        "-- note\nINSERT INTO `departments` VALUES \n('d1','It\\'s'),\n('d1',NULL);\n",
    )
    file(
        "b.dump",
        "(1),\nINSERT INTO `salaries` VALUES (1,5,'2001-01-01',NULL),\n(1,'x',NULL,NULL),\n(1),\n(1,5,'20",
    )
    for _ in range(2):
        report = run("load-dump", tmp_path / "in", out / "tables")
    assert report == {
        "departments": 2,
        "employees": 0,
        "dept_manager": 0,
        "titles": 0,
        "salaries": 1,
        "rejected": 4,
    }
    assert_rows(
        read_dump_table(spark, str(out / "tables"), "salaries"),
        [(1, 5, date(2001, 1, 1), None)],
    )
    rejected_df = read_dump_table(spark, str(out / "tables"), "rejected").where(
        "file_name LIKE '%/b.dump'"
    )
    expected_reasons = [
        (1, "unknown table"),
        (3, "wrong type"),
        (4, "wrong length"),
        (5, "broken tuple"),
    ]
    assert_rows(rejected_df.select("line_no", "reason"), expected_reasons)
    assert run("check-dump", tmp_path / "in", out / "faults") == {
        "not_null": 3,
        "primary_key": 1,
        "employee_exists": 2,
    }


def test_sql_dump_jobs_apply_custom_schemas_and_constraints(spark, run, file, out):
    rules = [
        {"rule": "OneOf", "name": "flag", "column": "official", "values": ["T", "F"]},
        {"rule": "Unique", "name": "key", "columns": ["code"]},
    ]
    columns = {"code": "string", "official": "string", "share": "decimal(4,1)"}
    cli_args = "--declarations", file(
        "tables.json", json.dumps({"language": {"columns": columns, "rules": rules}})
    )
    dump = file(
        "lands.sql", "INSERT INTO `language` VALUES ('A','T',5.3),\n('A','?',NULL);\n"
    )
    assert run("load-dump", dump, out / "tables", *cli_args) == {
        "language": 2,
        "rejected": 0,
    }
    assert_rows(
        read_dump_table(spark, str(out / "tables"), "language"),
        [("A", "T", Decimal("5.3")), ("A", "?", None)],
    )
    assert run("check-dump", dump, out / "faults", *cli_args) == {"flag": 1, "key": 1}


def test_document_jobs(spark, run, file, out, tmp_path):
    file("a.html", "<p>é</p>\r\n")
    assert run("ingest-documents", tmp_path / "in", out) == {
        "n_documents": 1,
        "n_bytes": 11,
    }
    run("list-documents", out, tmp_path / "listing")
    assert_rows(
        parquet(spark, tmp_path / "listing"), [("a.html", 11, 1, "<p>é</p>\r\n")]
    )
    run("fetch-document", out, "a.html", tmp_path / "copy")
    assert (tmp_path / "copy").read_bytes() == (tmp_path / "in" / "a.html").read_bytes()


def test_current_departments_are_written_and_registered_as_views(
    spark, run, table, out
):
    rows = [
        (1, "d1", date(1990, 1, 1), date(1995, 1, 1)),
        (1, "d2", date(1995, 1, 1), date(9999, 1, 1)),
    ]
    table(
        rows, "emp_no bigint, dept_no string, from_date date, to_date date"
    ).write.parquet(str(out / "periods"))
    run("find-current-departments", out / "periods", out / "current")
    assert_rows(parquet(spark, out / "current"), rows[1:])
    assert_rows(
        spark.sql(
            "SELECT dept_no FROM current_assignments NATURAL JOIN latest_assignment_dates"
        ),
        [("d2",)],
    )


def test_recoding_udf_is_applied_before_sales_feature_encoding(spark, file):
    misspelled = file(
        "sales.csv",
        f"{SALES_COLUMNS},Item_Outlet_Sales\nFD1,1,LF,1,Teas,1,O1,1999,,,GroceryStore,\n",
    )
    fix_spelling = make_udf(
        lambda outlet_type: outlet_type.replace("yS", "y S"), "string"
    )
    encoded_df = features(
        read_sales(spark, [misspelled]), {"outlet_type": fix_spelling}
    )
    assert_rows(encoded_df.select("outlet_type_0", "outlet_size_1"), [(1.0, 1.0)])

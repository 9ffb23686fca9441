"""End-to-end tests for the batch jobs. All orders, products and logs are synthetic."""

import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import (
    adhoc_sql,
    catalogue_table,
    intake,
    log_index,
    logs,
    order_archive,
    order_reports,
    order_table,
    price_reports,
    revenue_reports,
    revenue_table,
)
from tallyhouse.plans import parallel
from tallyhouse.queries.revenue import sink_csv
from tallyhouse.sinks.files import write_avro
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.exports import ORDERS_LAYOUT
from tests.support import (
    get_parquet_codec,
    configured,
    list_data_files,
    frame,
    measure_max_task_shuffle_rows,
    make_numbered_lines,
    rows_of,
    measure_total_shuffle_rows,
    read_output_text,
    write_files,
    write_rows,
)

ORDER_EXPORT = """\
1,2013-07-25 00:00:00.0,101,CLOSED
2,2013-07-25 00:00:00.0,102,COMPLETE
3,2013-07-25 00:00:00.0,103,COMPLETE,gift
N4,2013-08-01 00:00:00.0,101,PENDING
5,2014-07-01 00:00:00.0,104,COMPLETE

6,2014-07-24 00:00:00.0,102,CLOSED
"""
BAD_ORDER_LINES = [
    ("orders.txt", 4, "N4,2013-08-01 00:00:00.0,101,PENDING", "bad_number"),
    ("orders.txt", 6, "", "short"),
]
PRODUCT_EXPORT = """\
1|2|Ball||10.00|u1
2|2|"Pro" bat|wood, ash|99.99|u2
2|2|"Pro" bat|wood, ash|99.99|u2
3|2|Net||100.00|u3
4|3|Broken
5|4|Rebate||-5.00|u5
"""
JULY_29, DAY = 1375070400000, 86_400_000


@pytest.fixture
def order_folder(tmp_path) -> str:
    return write_files(tmp_path / "orders", {"orders.txt": ORDER_EXPORT})


@pytest.fixture
def product_folder(tmp_path) -> str:
    return write_files(tmp_path / "products", {"products.txt": PRODUCT_EXPORT})


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def avro_folders(spark, tmp_path) -> tuple[str, str]:
    orders = [
        (1, JULY_29, 7, "CLOSED"),
        (2, JULY_29 + 1, 7, "CLOSED"),
        (3, JULY_29 + DAY, 7, None),
    ]
    items = [(1, 10.25), (1, 20.5), (2, 5.0), (3, 7.5), (9, 1.0)]
    item_rows = [
        (n, order, 1, 1, amount, amount) for n, (order, amount) in enumerate(items)
    ]
    write_avro(
        frame(spark, "order_records", [*orders, (4, 0, 7, "EMPTY")]),
        str(tmp_path / "o"),
    )
    write_avro(frame(spark, "order_items", item_rows), str(tmp_path / "i"))
    return str(tmp_path / "o"), str(tmp_path / "i")


def read_single_parquet_file(folder, codec: str) -> list[dict]:
    [file] = list_data_files(folder)
    assert get_parquet_codec(file) == codec
    return pq.read_table(file).to_pylist()


def update(
    update_id: int, order: int, order_date: int | None, status: str, hour: int
) -> tuple:
    return (
        update_id,
        order,
        order_date,
        7,
        status,
        datetime(2014, 1, 1, hour),
        datetime(2014, 1, 2),
    )


def test_order_reports_are_sorted_newest_first_and_overwrite_stale_output(
    spark, order_folder, out
):
    write_files(out, {"monthly/part-old": "stale", "notes.txt": "mine"})
    order_reports.report_orders(spark, order_folder, str(out))
    assert read_output_text(out / "monthly").split("\n") == [
        "Fecha 2014-07, Total 2",
        "\t\t CLOSED               \t 1",
        "\t\t COMPLETE             \t 1",
        "-" * 45,
        "Fecha 2013-07, Total 3",
        "\t\t COMPLETE             \t 2",
        "\t\t CLOSED               \t 1",
        "-" * 45,
        "",
    ]
    assert read_output_text(out / "yearly") == read_output_text(
        out / "monthly"
    ).replace("-07", "")
    assert rows_of(intake.read_quarantine(spark, str(out))) == BAD_ORDER_LINES
    assert (out / "notes.txt").read_text() == "mine"


def test_status_counts_and_daily_report(spark, order_folder, out):
    order_reports.count_statuses(spark, order_folder, str(out))
    order_reports.report_days(spark, order_folder, "2014-07", str(out))
    assert read_output_text(out / "statuses") == "COMPLETE,3\nCLOSED,2\n"
    assert read_output_text(out / "daily").splitlines() == [
        "2014-07-24 00:00:00.0,1,CLOSED,1",
        "2014-07-01 00:00:00.0,1,COMPLETE,1",
    ]


def test_month_filter_applies_only_to_monthly_report(spark, order_folder, out):
    assert rows_of(
        order_reports.report_orders(spark, order_folder, str(out), month="2013")
    ) == [
        ("month", "2013-07", 3, "CLOSED", 1, 2),
        ("month", "2013-07", 3, "COMPLETE", 2, 1),
        ("year", "2013", 3, "CLOSED", 1, 4),
        ("year", "2013", 3, "COMPLETE", 2, 3),
        ("year", "2014", 2, "CLOSED", 1, 1),
        ("year", "2014", 2, "COMPLETE", 1, 2),
    ]
    assert "2014" not in read_output_text(
        out / "monthly"
    ) and "2014" in read_output_text(out / "yearly")


def test_orders_outside_report_month_are_aggregated_into_one_row(spark, tmp_path):
    lines = [f"{n},2013-01-01 00:00:00.{n},1,S{n}\n" for n in range(500)] + [
        "1,2014-07-01,1,X"
    ]
    folder = write_files(tmp_path, {"f": "".join(lines)})
    partial_counts = order_reports.compute_partial_counts(
        spark, folder, "day", "2014-07"
    )
    assert rows_of(partial_counts.select("period", "n")) == [
        (None, 500),
        ("2014-07-01", 1),
    ]


def test_strict_mode_fails_before_writing_output(
    spark, order_folder, product_folder, out
):
    with pytest.raises(intake.BadLineError, match="orders.txt, line 4: bad_number"):
        order_reports.report_orders(spark, order_folder, str(out), strict=True)
    with pytest.raises(intake.BadLineError, match="orders.txt, line 4: bad_number"):
        intake.load_export(spark, order_folder, str(out), ORDERS_LAYOUT, strict=True)
    with pytest.raises(intake.BadLineError, match="products.txt, line 5: short"):
        price_reports.report_prices(spark, product_folder, 100, str(out), strict=True)
    assert not out.exists()


def test_reload_overwrites_table_and_quarantine(spark, order_folder, tmp_path, out):
    assert intake.load_export(spark, order_folder, str(out), ORDERS_LAYOUT).count() == 5
    assert rows_of(intake.read_quarantine(spark, str(out))) == BAD_ORDER_LINES
    clean_folder = write_files(tmp_path / "clean", {"new": " 7 ,,+8,null"})
    loaded = intake.load_export(
        spark, clean_folder, str(out), ORDERS_LAYOUT, strict=True
    )
    assert rows_of(loaded) == [("new", 1, 7, "", 8, "null")]
    assert rows_of(intake.read_quarantine(spark, str(out))) == []


def test_revenue_reports_are_written_sorted_in_all_formats(spark, avro_folders, out):
    write_files(out, {"day/csv/part-old": "stale", "instant/gzip/part-old": "stale"})
    revenue_reports.report_revenue(spark, *avro_folders, str(out))
    expected = {
        "day": ["2013-07-30,,7.5,1", "2013-07-29,CLOSED,35.75,2"],
        "day_decimal": ["2013-07-30,,7.50,1", "2013-07-29,CLOSED,35.75,2"],
        "instant": [
            f"{JULY_29 + DAY},,7.5,1",
            f"{JULY_29 + 1},CLOSED,5.0,1",
            f"{JULY_29},CLOSED,30.75,2",
        ],
    }
    assert len(list_data_files(out)) == 9
    for name, lines in expected.items():
        two_decimal_lines = [re.sub(r"\.\d\b", r"\g<0>0", line) for line in lines]
        assert read_output_text(out / name / "csv").splitlines() == two_decimal_lines
        for codec in ("gzip", "snappy"):
            rows = read_single_parquet_file(out / name / codec, codec.upper())
            assert [
                ",".join(str(value or "") for value in row.values()) for row in rows
            ] == lines
    assert (
        "order_formatted_date"
        in read_single_parquet_file(out / "day_decimal" / "gzip", "GZIP")[0]
    )
    assert (
        spark.sql("SELECT sum(order_item_subtotal) FROM order_joined").first()[0]
        == 43.25
    )


def test_csv_writes_large_amounts_without_scientific_notation(spark, tmp_path, out):
    tables = {
        "order_records": [(1, JULY_29, 7, "A")],
        "order_items": [(1, 1, 1, 1, 12_345_678.90, 1.0)],
    }
    for name, rows in tables.items():
        write_avro(frame(spark, name, rows), str(tmp_path / name))
        write_rows(tmp_path / f"{name}.parquet", name, rows)
    folders = (str(tmp_path / name) for name in tables)
    reports = [
        revenue_reports.report_revenue(spark, *folders, str(out)),
        sink_csv(spark, str(tmp_path), str(out / "single" / "csv")),
    ]
    for name in ("day", "day_decimal", "instant", "single"):
        assert ",A,12345678.90,1" in read_output_text(out / name / "csv")
    for report in reports:
        assert ("total_amount", "double") in report.dtypes
        assert report.first().total_amount == 12_345_678.90


def test_order_lines_are_archived_with_gzip(spark, avro_folders, out):
    assert (
        revenue_reports.archive_order_lines(spark, *avro_folders, str(out)).count() == 4
    )
    assert all(".gz." in file.name for file in list_data_files(out))


def test_price_statistics_are_written_in_three_variants(spark, product_folder, out):
    price_reports.report_prices(spark, product_folder, 100, str(out))
    by_product = read_single_parquet_file(out / "by_product", "SNAPPY")
    assert [tuple(row.values()) for row in by_product] == [
        (2, 99.99, 2, 69.99, 10),
        (4, -5, 1, -5, -5),
    ]
    assert read_single_parquet_file(out / "by_product_decimal", "SNAPPY")[0] == {
        "product_cat_id": 2,
        "maximum_price": 99.99,
        "total_products": 2,
        "average_price": Decimal("69.99"),
        "minimum_price": 10.0,
    }
    assert tuple(read_single_parquet_file(out / "by_line", "SNAPPY")[0].values()) == (
        2,
        99.99,
        3,
        20998 / 300,
        10,
    )
    assert rows_of(intake.read_quarantine(spark, str(out))) == [
        ("products.txt", 5, "4|3|Broken", "short")
    ]


def test_price_list_exports_to_a_single_file(spark, out):
    products = [
        (1, 2, 'a "b"', "", 5.0, None),
        (2, 2, " c", "d,e", 19.99, "u"),
        (3, None, "f", "", 0.0, ""),
    ]
    products_df = frame(
        spark, "product_records", [*products, products[0], (4, 2, "g", "", 20.0, "")]
    )
    price_reports.export_price_list(
        products_df, str(out), Decimal("19.995"), single_file=True
    )
    assert len(list_data_files(out)) == 1
    assert read_output_text(out).splitlines() == [
        "3,,f,,0.00,,1",
        '2,2, c,"d,e",19.99,u,2',
        '1,2,"a ""b""",,5.00,,3',
    ]


def test_product_upsert_is_idempotent(spark, product_folder, out):
    existing_products = [
        (1, 2, "Ball", "", 10.0, "u1"),
        (3, 2, "Net", None, 100.0, "u3"),
        (9, 1, "Old", "", 1.1, ""),
    ]
    products_df = frame(spark, "product_records", existing_products)
    first_run, second_run = (
        rows_of(catalogue_table.upsert_products(products_df, product_folder, str(out)))
        for _ in range(2)
    )
    assert [row[-1] for row in first_run] == [
        "unchanged",
        "inserted",
        "updated",
        "inserted",
        "kept",
    ]
    assert [row[-1] for row in second_run] == ["unchanged"] * 4 + ["kept"]
    catalogue = TableStore(spark, str(out)).read(catalogue_table.CATALOGUE)
    assert rows_of(catalogue) == [row[:6] for row in first_run]


def test_order_merge_tolerates_late_replayed_and_failed_batches(
    spark, out, monkeypatch
):
    store = TableStore(spark, str(out))
    order_table.store_orders(
        store, frame(spark, "order_records", [(1, 0, 7, "A"), (2, 0, 7, "A")])
    )
    first_batch = frame(
        spark,
        "order_updates",
        [update(5, 1, None, "NEW", 9), update(6, 3, 0, "NEW", 9)],
    )
    late_batch = frame(
        spark,
        "order_updates",
        [update(4, 1, 0, "TIED", 9), update(7, 3, 0, "NEWER", 9)],
    )
    for batch in (first_batch, late_batch, first_batch):
        order_table.merge_orders(store, batch)

    monkeypatch.setattr("tallyhouse.filesystem.Folder.publish_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        order_table.merge_orders(
            store, frame(spark, "order_updates", [update(8, 2, 0, "LOST", 10)])
        )
    orders = order_table.read_orders(TableStore(spark, str(out)))
    assert rows_of(
        orders.select("order_id", "order_date", "order_status", "action")
    ) == [
        (1, None, "NEW", "updated"),
        (2, 0, "A", "kept"),
        (3, 0, "NEWER", "inserted"),
    ]


def test_batches_contain_all_updates_in_arrival_order(spark):
    rows = [
        (n, 1, 0, 7, "A", datetime(2014, 1, 1), datetime(2014, 1, 1 + n % 6))
        for n in range(30)
    ]
    batches = order_table.split_batches_by_arrival(
        frame(spark, "order_updates", rows), 3
    )
    days_per_batch = [
        sorted(row.received_at.day for row in batch.collect()) for batch in batches
    ]
    assert days_per_batch == [
        [first_day] * 5 + [first_day + 1] * 5 for first_day in (1, 3, 5)
    ]


def test_incremental_refresh_rewrites_only_changed_days(spark, out):
    store = TableStore(spark, str(out))
    orders = [(1, JULY_29, 7, "A"), (2, JULY_29 + DAY, 7, "A"), (3, JULY_29, 7, "A")]
    items = [(1, 1, 1, 1, 2.5, 2.5), (2, 2, 1, 1, 4.0, 4.0), (3, 3, 1, 1, None, None)]
    revenue_table.store_report(
        store, frame(spark, "order_records", orders), frame(spark, "order_items", items)
    )
    existing_files = set(list_data_files(out / "report"))
    for _ in range(2):
        revenue_table.apply_updates(
            store,
            frame(spark, "order_updates", [update(1, 1, JULY_29 + 5 * DAY, "B", 1)]),
        )
    assert rows_of(revenue_table.read_report(store)) == [
        (date(2013, 7, 29), "A", None, 1, 1),
        (date(2013, 7, 30), "A", 4.0, 1, 1),
        (date(2013, 8, 3), "B", 2.5, 1, 1),
    ]
    new_files = set(list_data_files(out / "report")) - existing_files
    days = [
        day
        for file in new_files
        for day in pq.read_table(file)["order_day"].to_pylist()
    ]
    assert sorted(days) == [date(2013, 7, 29), date(2013, 8, 3)]


def test_log_search_writes_listing_and_counts(spark, tmp_path, out, monkeypatch):
    files = {
        "b/.log": "db error Exception \r\ntrace db\n",
        "a.log": "x\ndb\n" * 6,
        "none": "x",
    }
    monkeypatch.chdir(write_files(tmp_path / "logs", files))
    results = logs.search_logs(spark, "db", output_folder=str(out))
    expected = [("a.log", line_no, "match", "[db]") for line_no in range(2, 13, 2)]
    expected += [
        ("b/.log", 1, "match", "[db] error Exception"),
        ("b/.log", 2, "context", "trace [db]"),
    ]
    assert [
        tuple(row.values())
        for row in read_single_parquet_file(out / "listing", "SNAPPY")
    ] == expected
    assert rows_of(spark.read.parquet(str(out / "file_matches"))) == [
        ("a.log", 6),
        ("b/.log", 1),
    ]
    assert {row[-2:] for row in rows_of(results)} == {(6, 7), (1, 7)}

    assert logs.search_logs(spark, "(", output_folder=str(out)).count() == 0
    assert read_single_parquet_file(out / "total_matches", "SNAPPY") == [
        {"total_matches": 0}
    ]


def test_invalid_saved_searches_are_reported(spark, out, caplog):
    terms = frame(spark, "search_terms", [(1, None), (2, ""), (3, "%"), (4, "a")])
    counts = logs.run_saved_searches(
        frame(spark, "log_lines", make_numbered_lines("f", ["", "aa"])), terms, str(out)
    )
    assert rows_of(counts) == [(3, None, 0, 0, None), (4, "f", 1, 2, 2)]
    assert rows_of(spark.read.parquet(str(out / "rejected_terms"))) == [
        (1, "null"),
        (2, "empty"),
    ]
    assert "rejected 2 saved searches" in caplog.text


def test_adhoc_sql_can_query_products_and_order_lines(
    spark, product_folder, avro_folders, out
):
    def run_query(query: str) -> list[tuple]:
        inputs = (f"{product_folder}/products.txt", *avro_folders)
        return rows_of(adhoc_sql.run_statement(spark, query, *inputs, str(out)))

    assert run_query(adhoc_sql.SALES_BELOW_LIST_PRICE) == [
        (1, 10.0, 4, 2, date(2013, 7, 30)),
        (2, 99.99, 0, 0, None),
        (3, 100.0, 0, 0, None),
        (5, -5.0, 0, 0, None),
    ]
    assert len(run_query("SELECT * FROM products WHERE productprice = 99.99")) == 2
    assert (
        tuple(read_single_parquet_file(out / "answer", "SNAPPY")[0])
        == adhoc_sql.PRODUCT_COLUMNS
    )
    quarantined_lines = rows_of(intake.read_quarantine(spark, str(out)))
    assert quarantined_lines == [("products.txt", 5, "4|3|Broken", "short")]


def test_redelivered_file_replaces_its_rows_in_every_month(spark, tmp_path, out):
    root = str(tmp_path / "archive")
    files = {
        "a/é 1%.txt": ORDER_EXPORT,
        "b": "7,2014-07-02,1,X\n8,soon,1,X",
        "c": "9,2012-01,1,X",
    }
    folder = write_files(tmp_path / "in", files)
    assert rows_of(order_archive.archive_orders(spark, folder, root)) == [
        ("2012-01", "c", 1, 1, 1, 1),
        ("2013-07", "a/é 1%.txt", 3, 1, 3, 3),
        ("2014-07", "a/é 1%.txt", 2, 5, 7, 3),
        ("2014-07", "b", 1, 1, 1, 3),
        ("soon", "b", 1, 2, 2, 1),
    ]
    assert order_archive.read_bad_lines(spark, root).count() == 2
    with pytest.raises(intake.BadLineError):
        order_archive.archive_orders(spark, folder, root, strict=True)

    write_files(tmp_path / "in", {"a/é 1%.txt": "1,2014-07-09,1,Y\n" * 2, "c": ""})
    order_archive.archive_orders(
        spark, f"{folder}/a/é 1%.txt", root, relative_to=folder
    )
    assert order_archive.archive_orders(spark, f"{folder}/c", root).count() == 3
    assert [row[3] for row in rows_of(order_archive.read_orders(spark, root))] == [
        1,
        1,
        7,
        8,
    ]
    assert order_archive.read_bad_lines(spark, root).count() == 0
    assert len(order_archive.read_orders(spark, root, "2014-07").inputFiles()) == 1
    order_archive.report_months(spark, root, str(out), "2014-07")
    assert read_output_text(out / "monthly").split() == [
        *"Fecha 2014-07, Total 3 Y 2 X 1".split(),
        "-" * 45,
    ]


def test_reindexing_a_file_replaces_its_postings(spark, tmp_path, out):
    root = str(out)
    initial_files = {
        "a": "db up db\nDB pool_2 up",
        "d/.b": "x\r\n\nup db=小型",
        "c": "db up gone",
    }
    log_index.index_logs(spark, write_files(tmp_path / "first", initial_files), root)
    matches = log_index.find_lines(spark, root, ["up", "db", "up"])
    assert rows_of(matches) == [("a", 1), ("c", 1), ("d/.b", 3)]

    updated_files = {"a": "up e\u0301\ndb, up", "c": ""}
    log_index.index_logs(spark, write_files(tmp_path / "second", updated_files), root)
    for _ in range(2):
        assert rows_of(log_index.find_lines(spark, root, ["db", "up"])) == [
            ("a", 2),
            ("d/.b", 3),
        ]
        assert rows_of(log_index.word_statistics(spark, root)) == [
            ("db", 2, 2, "a", 2),
            ("e\u0301", 1, 1, "a", 1),
            ("up", 3, 2, "a", 1),
            ("x", 1, 1, "d/.b", 1),
            ("小型", 1, 1, "d/.b", 3),
        ]
        log_index.compact(spark, root)
    with pytest.raises(FileNotFoundError, match="no word index"):
        log_index.find_lines(spark, str(tmp_path / "first"), ["db"])


def test_large_file_postings_are_aggregated_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    words = [f"w{i}" for i in range(200)]
    root = str(tmp_path / "index")
    log_folder = write_files(
        tmp_path / "logs", {"huge": (" ".join(words) + "\n") * 100}
    )
    log_index.index_logs(spark, log_folder, root)
    monkeypatch.setattr(parallel, "TASK_ROWS", 1000)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        statistics = log_index.word_statistics(spark, root)
        assert measure_max_task_shuffle_rows(spark, statistics.collect) <= 2000
    assert rows_of(statistics) == [(word, 100, 1, "huge", 1) for word in sorted(words)]


def test_word_index_does_not_shuffle_one_row_per_occurrence(spark, tmp_path):
    words = [f"w{i}" for i in range(20)]
    root = str(tmp_path / "index")
    log_folder = write_files(tmp_path / "logs", {"a": (" ".join(words) + "\n") * 1000})
    assert (
        measure_total_shuffle_rows(
            spark, lambda: log_index.index_logs(spark, log_folder, root)
        )
        < 2000
    )
    assert (
        measure_total_shuffle_rows(
            spark, log_index.word_statistics(spark, root).collect
        )
        < 1000
    )


def test_word_index_line_numbers_handle_block_boundaries_and_blank_or_long_lines(
    spark, tmp_path
):
    root = str(tmp_path / "index")
    long_line = "db up" + " " * log_index.LONG_LINE_BYTES
    log_index.index_logs(
        spark, write_files(tmp_path / "none", {"empty": "", "bare": "-\n"}), root
    )
    assert rows_of(log_index.word_statistics(spark, root)) == []

    matching_lines = dict.fromkeys([127, 128, 129, 255, 257, 384], "db up db") | {
        256: long_line,
        300: long_line,
    }
    text = "\n".join(
        (matching_lines | {5: "db", 385: "up"}).get(line_no, "")
        for line_no in range(1, 400)
    )
    log_index.index_logs(
        spark, write_files(tmp_path / "logs", {"a": text, "copy": text}), root
    )
    assert rows_of(log_index.find_lines(spark, root, ["db", "up"])) == [
        (path, line_no) for path in ("a", "copy") for line_no in sorted(matching_lines)
    ]
    statistics = log_index.word_statistics(spark, root)
    assert rows_of(statistics) == [("db", 18, 2, "a", 5), ("up", 18, 2, "a", 127)]


def test_legacy_row_per_line_index_supports_reads_and_appends(spark, tmp_path):
    root = str(tmp_path / "index")
    schema = "word string, path string, line_no bigint, run bigint"
    store = TableStore(spark, root)
    legacy_postings = replace(log_index.POSTINGS, schema=schema)
    with store.batch():
        store.replace(
            legacy_postings,
            frame(spark, schema, [("db", "a", 3, 0), ("db", "a", 130, 0)]),
        )
        store.replace(log_index.FILES, frame(spark, log_index.FILES.schema, [("a", 0)]))
        store.notes["runs"] = 1
    log_index.index_logs(spark, write_files(tmp_path / "logs", {"b": "db"}), root)
    for _ in range(2):
        assert rows_of(log_index.find_lines(spark, root, "db")) == [
            ("a", 3),
            ("a", 130),
            ("b", 1),
        ]
        assert rows_of(log_index.word_statistics(spark, root)) == [("db", 3, 2, "a", 3)]
        log_index.compact(spark, root)

"""Test the streaming jobs one micro-batch at a time, using synthetic data.

Each batch of input restarts the query, so the tests also cover resuming from a checkpoint. When
`interrupted` is set, the query fails once before and once after the batch is published.
"""

import os
from datetime import date, datetime, timedelta
from functools import partial
from itertools import batched, count
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.filesystem import Folder
from tallyhouse.jobs.intake import read_quarantine
from tallyhouse.operators.blocks import BlockRule
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import (
    daily_revenue,
    error_blocks,
    error_bursts,
    latest_status,
    match_windows,
    price_statistics,
    stalled_orders,
    status_report,
)
from tests.awkward import STARS, generate_edge_case_tables
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    configured,
    make_numbered_lines,
    rows_of,
    write_files,
    write_rows,
)

NOON = datetime(2014, 7, 1, 12)
NUM_BATCHES = 4
STREAMS = {
    daily_revenue: (["order_records", "order_items"], {}),
    price_statistics: (["product_text"], {}),
    latest_status: (["order_updates"], {}),
    stalled_orders: (["order_updates"], {}),
    error_blocks: (["log_lines"], {"rule": BlockRule("db")}),
    match_windows: (["log_lines"], {"text": "db"}),
    error_bursts: (["log_lines"], {}),
}


def run_to_completion(start_query, interrupted: bool) -> None:
    original_publish = Folder.publish_text

    def fail_before_publish(*_):
        raise OSError("interrupted")

    def fail_after_publish(*args):
        original_publish(*args)
        raise OSError("interrupted")

    for failing_publish in (
        (fail_before_publish, fail_after_publish) if interrupted else ()
    ):
        with mock.patch.object(Folder, "publish_text", failing_publish):
            with pytest.raises(StreamingQueryException, match="interrupted"):
                start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "tables")


@pytest.fixture
def feed(spark, tmp_path, root):
    """Return a factory for runners that stream input rows through a job and read its output."""

    def make_runner(job, *tables, **options):
        file_ids = count()

        def run_batch(*batches, interrupted=False):
            for table, rows in zip(tables, batches):
                write_rows(tmp_path / table / f"{next(file_ids)}.parquet", table, rows)
            streams = [
                stream_table(spark, str(tmp_path / table), table) for table in tables
            ]
            run_to_completion(
                partial(job.start, *streams, root, **options), interrupted
            )
            return rows_of(job.read(spark, root))

        return run_batch

    return make_runner


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_log_row(path: str, minutes: float, body: str) -> tuple:
    return path, 1, f"{at(minutes).isoformat(' ', 'milliseconds')} {body}"


def make_change_record(
    change_id: int, order: int, status: str | None, hours: int, delay: int = 0
) -> tuple:
    return change_id, order, 0, 7, status, at(hours * 60), at(hours * 60 + delay)


def test_status_report(spark, tmp_path, root):
    input_dir = write_files(
        tmp_path / "inbox", {"a": "1,2014-07-01,1,X\n" * 2, "b": "2,2014-08-01,1,X"}
    )
    start_query = partial(status_report.start, spark, input_dir, root)
    run_to_completion(partial(start_query, files_per_batch=1), interrupted=False)
    assert rows_of(status_report.read(spark, root)) == [
        ("2014-07", "X", 2, 2),
        ("2014-08", "X", 1, 1),
    ]

    write_files(
        tmp_path / "inbox", {"late/c": "1,2014-07-01,1,X\nbroken\n3,2014-07-09,1,\n"}
    )
    run_to_completion(start_query, interrupted=True)
    assert rows_of(status_report.read(spark, root)) == [
        ("2014-07", "", 1, 4),
        ("2014-07", "X", 3, 4),
        ("2014-08", "X", 1, 1),
    ]
    assert rows_of(read_quarantine(spark, root)) == [("late/c", 2, "broken", "short")]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, root):
    input_dir = write_files(tmp_path / "inbox", {})
    query = status_report.start(spark, input_dir, root, every="100 milliseconds")
    try:
        for file_number in (1, 2):
            write_files(tmp_path, {"draft": "1,2014-07-01,1,X"})
            (tmp_path / "draft").rename(f"{input_dir}/{file_number}")
            # The first call may return after a file listing that started before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows_of(status_report.read(spark, root)) == [
                ("2014-07", "X", file_number, file_number)
            ]
    finally:
        query.stop()


def test_stream_rejects_tables_ahead_of_checkpoint(spark, feed, root):
    store = TableStore(spark, root)
    with store.batch():
        store.notes["last_batch"] = 5
    with pytest.raises(StreamingQueryException, match="batch 0 cannot follow batch 5"):
        feed(error_bursts, "log_lines")([make_log_row("a", 0, "ERROR [db] x")])


def test_daily_revenue_joins_orders_and_items_in_any_arrival_order(feed):
    run_batch = feed(daily_revenue, "order_records", "order_items")
    first_order = (1, 0, 7, "A")
    second_order = (2, 0, 7, "A")
    order_date = date(1970, 1, 1)
    unpriced_item = (10, 1, 1, 1, None, None)
    early_item = (11, 2, 1, 1, 2.5, 2.5)
    orphan_item = (12, 9, 1, 1, 1.0, 1.0)
    assert run_batch(
        [first_order, (3, None, 7, None)], [unpriced_item, early_item, orphan_item]
    ) == [(order_date, "A", None, 1, 1)]
    late_items = [(13, 1, 1, 1, 0.1, 0.1), (14, 3, 1, 1, 0.0, 0.0)]
    assert run_batch(
        [first_order, second_order],
        [early_item, *late_items, *late_items],
        interrupted=True,
    ) == [
        (None, None, 0.0, 1, 1),
        (order_date, "A", 2.6, 2, 3),
    ]


def test_price_statistics_exclude_superseded_prices(spark, feed, root):
    run_batch = feed(price_statistics, "product_text")
    lines = [("b", 1, "1|1|||90|"), ("b", 2, "2|1|||10.01|"), ("b", 3, "3|2|||5|")]
    assert run_batch(lines) == [(1, 90.0, 2, 50.01, 10.01), (2, 5.0, 1, 5.0, 5.0)]
    stale_update = ("a", 9, "2|7|||1|")
    price_update = ("c", 1, "1|1|||100|")
    category_update = ("c", 2, "3|1|||5|")
    statistics = run_batch(
        [stale_update, price_update, category_update, ("c", 3, "3|1|||NaN|")],
        interrupted=True,
    )
    assert statistics == [(1, 10.01, 2, 7.51, 5.0)]
    assert rows_of(read_quarantine(spark, root)) == [
        ("c", 3, "3|1|||NaN|", "bad_number")
    ]


def test_latest_status_handles_late_and_duplicate_changes(feed):
    run_batch = feed(latest_status, "order_updates")
    latest_change = make_change_record(5, 1, None, 3, delay=60)
    assert run_batch([latest_change, latest_change]) == [(1, None, 5, at(180), 1, 0)]
    late_changes = [
        latest_change,
        make_change_record(9, 1, "OLD", 1, delay=61),
        make_change_record(4, 1, "TIED", 3),
    ]
    assert run_batch(late_changes, interrupted=True) == [(1, None, 5, at(180), 3, 1)]
    assert run_batch([*late_changes, make_change_record(1, 1, "NEW", 4)]) == [
        (1, "NEW", 1, at(240), 4, 1)
    ]


def test_alerts_are_raised_after_deadline_and_retracted_by_late_changes(feed):
    run_batch = feed(stalled_orders, "order_updates")
    large_order_id, deadline = 2**40, at(72 * 60)
    initial_changes = [
        make_change_record(1, 1, "HELD", 0),
        make_change_record(2, 2, "PENDING", 0),
    ]
    assert run_batch([*initial_changes, make_change_record(3, 3, "A", 72)]) == []
    assert run_batch(
        [make_change_record(4, large_order_id, "A", 73)], interrupted=True
    ) == [
        (1, 1, "HELD", deadline, None),
        (2, 2, "PENDING", deadline, None),
    ]
    alerts = run_batch(
        [
            make_change_record(5, 1, "A", 72),
            make_change_record(6, 2, "A", 80),
            make_change_record(2, 2, "PENDING", 0),
        ]
    )
    assert alerts == [(2, 2, "PENDING", deadline, at(80 * 60))]


def test_open_error_blocks_resume_across_batches(feed):
    run_batch = feed(error_blocks, "log_lines", rule=BlockRule("db"))
    header = "db error exception"
    first_batch = [("a", 1, header), ("a", 2, STARS), ("a", 3, STARS), ("b", 5, header)]
    assert run_batch(first_batch) == [("a", 1, 3, 2, False), ("b", 5, 5, 0, False)]
    second_batch = [
        ("a", 4, header),
        ("a", 5, STARS),
        ("a", 7, STARS),
        ("a", 8, header),
    ]
    closed_block = ("a", 1, 7, 5, True)
    open_block = ("a", 8, 8, 0, False)
    assert run_batch(second_batch, interrupted=True) == [
        closed_block,
        open_block,
        ("b", 5, 5, 0, False),
    ]
    assert run_batch([("b", 206, "out of reach")]) == [
        closed_block,
        open_block,
        ("b", 5, 5, 0, True),
    ]


def test_closed_blocks_from_small_batches_are_compacted_into_one_file(
    spark, feed, root
):
    run_batch = feed(error_blocks, "log_lines", rule=BlockRule("db"))
    for path in "abc":
        blocks = run_batch(
            make_numbered_lines(path, ["db error exception", *[STARS] * 4])
        )
    assert len(blocks) == 3
    assert (
        len(TableStore(spark, root).read(error_blocks.CLOSED_BLOCKS).inputFiles()) == 1
    )


def test_match_windows_count_distinct_files(feed):
    run_batch = feed(match_windows, "log_lines", text="db")
    initial_windows = run_batch(
        [
            make_log_row("a", 0, "INFO [db] x"),
            make_log_row("a", 0, "INFO [cart] x"),
            ("a", 1, "db"),
        ]
    )
    assert initial_windows == [
        (at(start), "INFO", 1, 1) for start in (-45, -30, -15, 0)
    ]
    late_rows = [
        make_log_row("a", -0.01, "INFO [db] x"),
        make_log_row("b", 14.99, "INFO [db] x"),
    ]
    assert run_batch(late_rows, interrupted=True) == [
        (at(-60), "INFO", 1, 1),
        *((at(start), "INFO", 3, 2) for start in (-45, -30, -15)),
        (at(0), "INFO", 2, 2),
    ]


def test_late_error_merges_two_bursts(feed):
    run_batch = feed(error_bursts, "log_lines")
    errors = [
        make_log_row("a", minutes, "ERROR [db] x") for minutes in (0, 0, 20, 30.01)
    ]
    last_burst = ("db", at(30.01), at(30.01), 1)
    initial_bursts = run_batch(
        [*errors, make_log_row("a", 10, "WARN [db] ERROR [db] x")]
    )
    assert initial_bursts == [
        ("db", at(0), at(0), 2),
        ("db", at(20), at(20), 1),
        last_burst,
    ]
    merged_bursts = run_batch([make_log_row("b", 10, "ERROR [db] x")], interrupted=True)
    assert merged_bursts == [("db", at(0), at(20), 4), last_burst]


@pytest.mark.parametrize("job", STREAMS)
def test_results_are_independent_of_batching_and_partitioning(
    spark, tmp_path, monkeypatch, job
):
    tables, options = STREAMS[job]
    for table in tables:
        rows = generate_edge_case_tables()[table]
        if job is error_blocks:
            rows.sort(key=lambda row: row[1])
        for batch_id, batch in enumerate(batched(rows, len(rows) // NUM_BATCHES + 1)):
            write_rows(tmp_path / table / str(batch_id), table, batch)
            os.utime(tmp_path / table / str(batch_id), (batch_id + 1, batch_id + 1))

    def run_job(files_per_batch: int) -> list[tuple]:
        root = f"{tmp_path}/by-{files_per_batch}"
        streams = [
            stream_table(spark, str(tmp_path / table_name), table_name, files_per_batch)
            for table_name in tables
        ]
        job.start(*streams, root, **options).awaitTermination()
        assert (
            TableStore(spark, root).notes["last_batch"]
            == NUM_BATCHES // files_per_batch - 1
        )
        return rows_of(job.read(spark, root))

    single_batch_rows = run_job(NUM_BATCHES)
    monkeypatch.setattr("tallyhouse.sinks.store.KEPT_VERSIONS", 1)
    monkeypatch.setattr("tallyhouse.sinks.parts.MIN_PART_ROWS", 16)
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        assert run_job(1) == single_batch_rows != []

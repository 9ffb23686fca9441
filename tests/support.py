"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Disable partition coalescing and auto-broadcast so small inputs shuffle like cluster-scale data.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def start_session() -> SparkSession:
    """Start a local session with a large UTC offset to catch time-zone-dependent results."""
    session = build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table. `schema` is a table name or DDL such as `"a bigint, b string"`."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_rows(path: Path, schema: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def list_data_files(folder) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def read_output_text(folder) -> str:
    return "".join(file.read_bytes().decode() for file in list_data_files(folder))


def get_parquet_codec(file: Path) -> str:
    return pq.ParquetFile(file).metadata.row_group(0).column(0).compression


def make_numbered_lines(path: str, lines) -> list[tuple]:
    return [(path, line_number, line) for line_number, line in enumerate(lines, 1)]


def in_order(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""

    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(result: DataFrame) -> list[tuple]:
    return in_order(result.collect())


def get_executed_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and return the maximum number of shuffle records read by a single task."""
    return max(
        task.shuffleReadMetrics().recordsRead()
        for task in _collect_task_metrics(spark, action)
    )


def measure_total_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and return the total number of shuffle records read across all tasks."""
    return sum(
        task.shuffleReadMetrics().recordsRead()
        for task in _collect_task_metrics(spark, action)
    )


def _collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_tasks = [
        jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        for job in jobs
        for stage_id in job.stageIds
    ]
    return [
        tasks.apply(i).taskMetrics().get()
        for tasks in stage_tasks
        for i in range(tasks.size())
    ]


def run_sql(data_dir: str, sql: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(sql)


def assert_same_rows(actual, expected) -> None:
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_values_equal, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names and rows match the DuckDB query, and return the row count."""
    expected = run_sql(data_dir, sql)
    rows = result.collect()
    assert result.columns == list(expected.columns)
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12)
    return ours == theirs

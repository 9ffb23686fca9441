"""Report file writers. Each writer overwrites any existing output at its path.

Row order is preserved within each file and across files sorted by name.
"""

from pyspark.sql import DataFrame

from tallyhouse.sources.avro import AVRO_FORMAT
from tallyhouse.sources.csv_files import CSV_OPTIONS


def write_parquet(rows: DataFrame, path: str, compression: str = "snappy") -> None:
    """Write Parquet with the given codec, overriding the session default."""
    rows.write.parquet(path, mode="overwrite", compression=compression)


def save_table(rows: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write Parquet and read it back, truncating the lineage of the returned DataFrame."""
    write_parquet(rows, path, compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write headerless CSV with standard quoting. Nulls and empty strings become empty fields."""
    rows.write.options(**CSV_OPTIONS, emptyValue="").csv(path, mode="overwrite")


def write_text(rows: DataFrame, path: str) -> None:
    """Write a single string column, each value followed by a line feed."""
    rows.write.mode("overwrite").text(path)


def write_avro(rows: DataFrame, path: str) -> None:
    """Write Avro files that embed the schema of `rows`."""
    rows.write.format(AVRO_FORMAT).mode("overwrite").save(path)


def to_single_sorted_partition(report: DataFrame, order: str = "position") -> DataFrame:
    """Coalesce an aggregated report to one partition sorted by `order`, for single-file output."""
    return report.coalesce(1).sortWithinPartitions(order)

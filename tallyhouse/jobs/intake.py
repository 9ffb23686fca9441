"""Text export ingestion: validation, quarantine and loading into typed tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.records import LINE_ORDER
from tallyhouse.sinks.files import save_table, write_parquet
from tallyhouse.sources.exports import (
    QUARANTINE_SCHEMA,
    ExportLayout,
    select_invalid_lines,
    select_valid_rows,
    parse_export,
    preaggregate_export,
)
from tallyhouse.sources.text_files import numbered, read_text


class BadLineError(ValueError):
    """Raised when a job encounters an invalid line in strict mode."""


def raise_on_bad_lines(parsed: DataFrame) -> None:
    """Raise `BadLineError` for the first invalid line of a parsed export, if any."""
    if invalid := select_invalid_lines(parsed).orderBy(*LINE_ORDER).first():
        raise BadLineError(
            f"{invalid.path}, line {invalid.line_no}: {invalid.problem}: {invalid.line!r}"
        )


def set_aside(parsed: DataFrame, output_folder: str, strict: bool = False) -> DataFrame:
    """Write the invalid lines of a parsed export to `quarantine`, and return its valid rows.

    If `strict`, the first invalid line raises `BadLineError` instead, before anything is written.
    """
    if strict:
        raise_on_bad_lines(parsed)
    write_parquet(select_invalid_lines(parsed), f"{output_folder}/quarantine")
    return select_valid_rows(parsed)


def read_quarantine(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the lines quarantined by a batch or streaming job: `(path, line_no, line, problem)`."""
    reader = spark.read.schema(QUARANTINE_SCHEMA)
    return reader.parquet(f"{output_folder}/quarantine", recursiveFileLookup=True)


def check_export(
    parsed: DataFrame, input_folder: str, output_folder: str, strict: bool
) -> None:
    """Quarantine a parsed scan's invalid lines via `set_aside`, in a pass that discards valid rows."""
    set_aside(preaggregate_export(parsed, input_folder), output_folder, strict)


@contextmanager
def validated_export(
    spark: SparkSession,
    input_folder: str,
    layout: ExportLayout,
    output_folder: str,
    strict: bool = False,
) -> Iterator[DataFrame]:
    """Read and parse an export once, quarantine invalid lines via `set_aside` and yield typed rows.

    The rows include `path` and `line_no`, and are cached until the context exits.
    """
    lines = parse_export(read_text(spark, input_folder), layout)
    with numbered(lines, input_folder) as parsed:
        yield set_aside(parsed, output_folder, strict)


def load_export(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    layout: ExportLayout,
    strict: bool = False,
) -> DataFrame:
    """Load a text export into the typed table `rows`, and its invalid lines into `quarantine`.

    Returns the typed table, including each row's source `path` and `line_no`.
    """
    with validated_export(
        spark, input_folder, layout, output_folder, strict
    ) as valid_rows:
        return save_table(valid_rows, f"{output_folder}/rows")
